"""Score journeys with an external service."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, inline

from touchcredit.operators.journeys import touches, with_has_journey
from touchcredit.operators.narrowing import prefilter_by_keys
from touchcredit.operators.requests import encode_requests, numbered_touches
from touchcredit.operators.responses import (
    USABLE,
    explode_credit_elements,
    latest_per_pair,
    parse_bodies,
)
from touchcredit.operators.scorers import HTTP_OK, ScoringService
from touchcredit.operators.skew import HotKeys, broadcast_if_small, salted_join
from touchcredit.plans.journeys import validate_journeys
from touchcredit.session import run_concurrently
from touchcredit.sources.archive import (
    RESPONSES_FOLDER,
    append_answer_lines,
    read_response_lines,
    read_response_arrays,
)
from touchcredit.sources.files import FileSystem
from touchcredit.sources.scratch import checkpoint, in_portions, scratch_tables
from touchcredit.sources.store import Commit, Snapshot
from touchcredit.tables import CONVERSIONS, CREDIT, FAILED_BATCHES, SESSIONS

log = logging.getLogger(__name__)

RUNS_NOTE = "scoring.runs"


def start_scoring_run(commit: Commit) -> str:
    """Increment the run counter and return the archive path. If the run never commits, the next run reuses it."""
    commit.notes[RUNS_NOTE] = str(int(commit.notes.get(RUNS_NOTE, 0)) + 1)
    return latest_archive(commit)


def latest_archive(snapshot: Snapshot) -> str:
    return f"{snapshot.root}/{RESPONSES_FOLDER}/run-{snapshot.notes[RUNS_NOTE]}"


def score_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    service: ScoringService,
    archive: str | None = None,
) -> DataFrame:
    """Validate and build the journeys, and pass them to `score_touches`."""
    steps = (
        partial(step, sessions, conversions)
        for step in (validate_journeys, numbered_touches)
    )
    _, touches_df = run_concurrently(sessions.sparkSession, *steps)
    return score_touches(touches_df, service, archive)


def score_touches(
    touches_df: DataFrame,
    service: ScoringService,
    archive: str | None = None,
    **options: str,
) -> DataFrame:
    """Send numbered touches in batches and return each batch's `attempts` and its `error` or parsed `body`.

    Failed batches are logged and do not block other batches. Requests are sent in groups, and each group's raw
    responses are appended to the `archive` folder, which is only created once there is a response to write.
    Requests that already have a valid archived response are skipped, so an interrupted run loses at most one
    group. `options` are passed to `append_answer_lines`.
    """
    spark = touches_df.sparkSession
    requests = encode_requests(
        touches_df, service.batch_size, service.rules, service.whole_journeys
    )
    requests = requests.select(
        "batch_id", "records", "pieces", service.request_digest(), "body"
    )
    results = []
    if archive and FileSystem(spark, archive).exists(archive):
        requests = checkpoint(requests)
        archived = read_archived_responses(spark, archive, skip_damaged=True).where(
            USABLE
        )
        results.append(
            checkpoint(
                requests.drop("body").join(
                    archived.drop("batch_id", "records", "pieces"), "request"
                )
            )
        )
        requests = requests.join(results[0].select("request"), "request", "left_anti")

    with in_portions(
        requests,
        service.batches_per_save,
        service.tasks or spark.sparkContext.defaultParallelism,
    ) as groups:
        for group in groups:
            results.append(checkpoint(parse_bodies(service.send(group))))
            if _report(results[-1]) and archive:
                append_answer_lines(
                    results[-1].where("body IS NOT NULL"), archive, **options
                )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def _report(outcomes: DataFrame) -> int:
    """Log batch outcomes and return the number of batches with a response body."""
    response_count, invalid_count, failed_count, sample_error = outcomes.selectExpr(
        "count(body)",
        f"count_if(body IS NOT NULL AND NOT {USABLE})",
        "count(error)",
        "min_by(concat('batch ', batch_id, ', ', error), error)",
    ).first()
    log.info("%d batches were answered", response_count)
    if invalid_count:
        log.warning("%d batches got an answer that cannot be used", invalid_count)
    if failed_count:
        log.warning("%d batches were given up, such as %s", failed_count, sample_error)
    return response_count


def read_archived_responses(
    spark: SparkSession, archive: str, skip_damaged: bool = False
) -> DataFrame:
    """Read and parse archived responses, deduplicated by batch, request and outcome."""
    parsed = checkpoint(parse_bodies(read_response_lines(spark, archive, skip_damaged)))
    dedup_keys = ["batch_id", "request", "outcome"]
    # Duplicates are rare, so check for them first to avoid shuffling the response bodies.
    has_duplicates = parsed.groupBy(*dedup_keys).count().where("count > 1").count()
    return checkpoint(parsed.dropDuplicates(dedup_keys)) if has_duplicates else parsed


def store_failed_batches(commit: Commit, outcomes: DataFrame) -> None:
    """Overwrite `failed_batches` with the batches from this run that have no valid response.

    `outcome` is `http_error` for an error status, `no_answer` if no response arrived, or otherwise the reason
    the body is invalid.
    """
    error_outcome = f"IF(http_status = {HTTP_OK}, 'not_json', 'http_error')"
    failed = outcomes.where(f"NOT {USABLE}").withColumns(
        {
            "outcome": expr(f"IF(refusal IS NULL, outcome, {error_outcome})"),
            "error": expr("coalesce(error, concat_ws(' ', outcome, status_code))"),
            "body": coalesce("body", "refusal"),
        }
    )
    if commit.may_have_rows(FAILED_BATCHES) or failed.count():
        commit.overwrite(FAILED_BATCHES, failed)


def extract_credit(answers: DataFrame) -> DataFrame:
    """Extract the latest credit row per (conv_id, session_id) from one run's valid responses."""
    return latest_per_pair(
        explode_credit_elements(answers.withColumnRenamed("batch_id", "response_id"))
    )


def store_answers(
    commit: Commit, conversions: DataFrame, answers: DataFrame, everything: bool = False
) -> DataFrame:
    """Store credit from the responses for `conversions`, replacing each journey atomically.

    A journey with any failed batch keeps its existing credit. Credit is deleted for conversions that no longer
    have a journey. For a full refresh (`everything`), the table is rewritten so readers scan no superseded rows.
    """
    new_credit = _exclude_partial_replacements(
        commit, extract_credit(answers), _find_partially_scored_conversions(answers)
    )
    if not commit.may_have_rows(CREDIT):
        return commit.overwrite(CREDIT, new_credit)
    if not everything:
        _delete_empty_journey_credit(commit, conversions)
        return commit.replace_groups(CREDIT, new_credit, by="conv_id")
    replaced = checkpoint(new_credit.select("conv_id").distinct())
    with scratch_tables(commit.spark) as materialize:
        # Only retained credit can be orphaned. Include conversions with a null id so that they are rejected.
        retained = materialize(_get_retained_conversion_ids(commit, replaced))
        to_check = conversions.join(retained, "conv_id", "left_semi").unionByName(
            conversions.where("conv_id IS NULL")
        )
        _delete_empty_journey_credit(commit, materialize(to_check))
        return rewrite_credit(commit, new_credit, replaced, retained)


def _delete_empty_journey_credit(commit: Commit, conversions: DataFrame) -> None:
    """Delete credit for any of the given conversions that have no journey."""
    sessions = commit.read(SESSIONS, near=conversions.select("user_id"))
    without_journey = with_has_journey(conversions, sessions).where("NOT has_journey")
    commit.retract(CREDIT, without_journey.select("conv_id"))


def _get_retained_conversion_ids(commit: Commit, replaced: DataFrame) -> DataFrame:
    """Return the ids of conversions that have stored credit and are not in `replaced`."""
    return commit.read(CREDIT).select("conv_id").distinct().exceptAll(replaced)


def rewrite_credit(
    commit: Commit,
    new_credit: DataFrame,
    replaced: DataFrame,
    retained: DataFrame | None = None,
) -> DataFrame:
    """Rewrite the credit table as a single layer: `new_credit` plus stored rows for conversions not in `replaced`.

    If the ids of all those conversions are already materialized, the caller can pass them as `retained`.
    """
    stored = commit.read(CREDIT, provenance=True).drop("ihc_revenue")
    replaced = replaced.select("conv_id")
    # Few conversions retain their credit, so prefilter by id to avoid shuffling the other rows.
    candidates = prefilter_by_keys(
        stored,
        (
            _get_retained_conversion_ids(commit, replaced)
            if retained is None
            else retained
        ),
    )
    hot_keys = HotKeys.find(stored if retained is None else candidates, "conv_id")
    retained_credit = salted_join(
        candidates, replaced, "conv_id", "left_anti", by="session_id", hot=hot_keys
    )
    new_credit = new_credit.select(
        *(
            name
            for name in new_credit.columns
            if name in {**CREDIT.types, **CREDIT.provenance}
        )
    )
    return commit.overwrite(
        CREDIT, new_credit.unionByName(retained_credit, allowMissingColumns=True)
    )


def restore_answer_lines(commit: Commit, archive: str) -> DataFrame:
    """Restore credit from one run's archived responses, replacing each journey atomically."""
    responses = read_archived_responses(commit.spark, archive)
    new_credit = _exclude_partial_replacements(
        commit, extract_credit(responses), _find_partially_scored_conversions(responses)
    )
    return commit.replace_groups(CREDIT, new_credit, by="conv_id")


def restore_response_arrays(commit: Commit, archive: str) -> DataFrame:
    """Restore credit from files of response arrays, replacing each journey atomically.

    The files are ordered only by day, so ties are broken by the higher value. They also omit the requests,
    so a journey is considered complete if none of its touches is missing.
    """
    commit.create(SESSIONS, CONVERSIONS)
    grouped = read_response_arrays(commit.spark, archive).groupBy(*CREDIT.key)
    new_credit = checkpoint(grouped.agg(expr("max(struct(day, ihc)).ihc AS ihc")))
    conversions = commit.read(
        CONVERSIONS, among=new_credit.select("conv_id").distinct()
    )
    missing_touches = touches(commit.read(SESSIONS), conversions).join(
        new_credit, list(CREDIT.key), "left_anti"
    )
    new_credit = _exclude_partial_replacements(
        commit, new_credit, missing_touches.select("conv_id").distinct()
    )
    return commit.replace_groups(CREDIT, new_credit, by="conv_id")


def _find_partially_scored_conversions(answers: DataFrame) -> DataFrame:
    """Return the ids of conversions split across batches where only some batches got a valid response."""
    chunks = answers.where(USABLE).select(inline("pieces")).groupBy("conv_id")
    return (
        chunks.agg(expr("sum(records) <> max(length) AS is_partial"))
        .where("is_partial")
        .select("conv_id")
    )


def _exclude_partial_replacements(
    commit: Commit, new_credit: DataFrame, partial_ids: DataFrame
) -> DataFrame:
    """Exclude partially scored journeys that already have stored credit.

    Journeys without stored credit keep their partial results, since partial credit is preferable to none.
    """
    if (
        not commit.may_have_rows(CREDIT)
        or (partial_ids := checkpoint(partial_ids)).isEmpty()
    ):
        return new_credit
    excluded_ids = checkpoint(
        commit.read(CREDIT, among=partial_ids).select("conv_id").distinct()
    )
    return new_credit.join(
        broadcast_if_small(excluded_ids, excluded_ids.count()), "conv_id", "left_anti"
    )

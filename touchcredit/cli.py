"""Command line for the jobs: `python -m touchcredit <command>`. `@file` reads options from a file."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from touchcredit.operators.phases import DEFAULT_RULES, PhaseModel, Rule
from touchcredit.operators.report import CostMode
from touchcredit.operators.requests import decode_rules
from touchcredit.operators.scorers import HttpScorer, ScoringService, last_touch_scorer
from touchcredit.plans import credit
from touchcredit.plans.attribution import backfill_credit, run_attribution
from touchcredit.plans.daily import STAGES, DailyRun
from touchcredit.plans.journeys import export_journeys, log_journey_stats
from touchcredit.plans.merges import merge_feeds
from touchcredit.plans.reporting import export_report, update_report
from touchcredit.plans.rescoring import rescore_journeys
from touchcredit.plans.retention import erase_inactive_users, folders_to_expire
from touchcredit.plans.scoring import (
    restore_answer_lines,
    restore_response_arrays,
    score_journeys,
)
from touchcredit.plans.setup import SetupError, load_databases, load_files, set_up
from touchcredit.queries.catalog import QUERIES
from touchcredit.session import get_session
from touchcredit.sources.files import FileSystem
from touchcredit.sources.inputs import READ_OPTIONS, read_files
from touchcredit.sources.sqlite import write_databases
from touchcredit.sources.store import Store
from touchcredit.streaming.attribution import IncrementalAttribution, ReportRefresh
from touchcredit.streaming.audiences import OpenJourneys, RecentTouches
from touchcredit.streaming.replay import replay
from touchcredit.streaming.traffic import ChannelSpend, HourlyTraffic, SessionIngest
from touchcredit.tables import (
    CONVERSIONS,
    FEED_TARGETS,
    INPUT_TABLES,
    RESPONSES,
    SESSIONS,
    STORED_TABLES,
)

API_KEY_ENV_VAR = "TOUCHCREDIT_API_KEY"

FEEDS = {feed.name: feed for feed in FEED_TARGETS}
RESPONSE_POLICIES = {
    "refuse-response": credit.append_whole_responses,
    "keep-first": credit.append_new_pairs,
    "keep-newest": credit.upsert_newer_pairs,
    "replace-journey": credit.replace_journeys,
}
ARCHIVE_LAYOUTS = {"lines": restore_answer_lines, "arrays": restore_response_arrays}
STREAM_JOBS = {
    job.name: job
    for job in (
        IncrementalAttribution,
        ReportRefresh,
        SessionIngest,
        ChannelSpend,
        HourlyTraffic,
        RecentTouches,
        OpenJourneys,
    )
}


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create the stored tables that are absent, and show the size of each."""
    set_up(Store(spark, options.store)).show(truncate=False)


def load(spark: SparkSession, options: Namespace) -> None:
    """Replace the store's sessions, conversions and costs with those in files."""
    store = Store(spark, options.store)
    if options.format == "sqlite":
        load_databases(store, options.source)
    else:
        load_files(store, options.source, *INPUT_TABLES, file_format=options.format)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge Parquet files of one feed's deliveries into its stored table."""
    feed = FEEDS[options.feed]
    with Store(spark, options.store).commit() as commit:
        merge_feeds(commit, {feed: read_files(spark, options.source, feed)})


def journeys(spark: SparkSession, options: Namespace) -> None:
    """Log the journeys' statistics, and optionally export the journeys in order as Parquet."""
    sessions, conversions, costs = map(
        Store(spark, options.store).snapshot().read, INPUT_TABLES
    )
    log_journey_stats(sessions, conversions, options.start_date, options.end_date)
    if options.output:
        export_journeys(
            sessions,
            conversions,
            costs,
            options.output,
            options.start_date,
            options.end_date,
        )


def score(spark: SparkSession, options: Namespace) -> None:
    """Send all journeys to a scorer and archive its answers, without storing credit. A rerun resumes."""
    tables = Store(spark, options.store).snapshot()
    score_journeys(
        tables.read(SESSIONS),
        tables.read(CONVERSIONS),
        _build_service(options),
        options.output,
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Score the journeys, store credit and report, and export the report as CSV."""
    store = Store(spark, options.store)
    run_attribution(
        store,
        _build_scorer(options),
        options.output,
        options.start_date,
        options.end_date,
        options.cost_mode,
    )


def daily(spark: SparkSession, options: Namespace) -> None:
    """Run, or resume, one day's stages with an outside scorer."""
    store = Store(spark, options.store)
    DailyRun(
        store,
        _build_service(options),
        options.output,
        options.run_id,
        options.cost_mode,
    ).run(options.until)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Score only the journeys whose stored credit is incomplete."""
    backfill_credit(Store(spark, options.store), _build_scorer(options))


def rescore(spark: SparkSession, options: Namespace) -> None:
    """Send all journeys to a scorer, and replace the credit of those that it answers whole. A rerun resumes."""
    rescore_journeys(Store(spark, options.store), _build_service(options))


def responses(spark: SparkSession, options: Namespace) -> None:
    """Store the credit in a Parquet log of scorer responses."""
    with Store(spark, options.store).commit() as commit:
        RESPONSE_POLICIES[options.on_repeat](
            commit, read_files(spark, options.source, RESPONSES)
        )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Store the credit in an archive of answers, without scoring again."""
    if not FileSystem(spark, options.source).exists(options.source):
        raise ValueError(f"there is no archive at {options.source}")
    with Store(spark, options.store).commit() as commit:
        ARCHIVE_LAYOUTS[options.layout](commit, options.source)


def report(spark: SparkSession, options: Namespace) -> None:
    """Update the stored report from the stored credit, and export it as CSV."""
    store = Store(spark, options.store)
    with store.commit() as commit:
        update_report(commit, options.cost_mode)
    export_report(store, options.output)


def dump(spark: SparkSession, options: Namespace) -> None:
    """Write the five stored tables to a folder of SQLite files."""
    tables = Store(spark, options.store).snapshot()
    for table in STORED_TABLES:
        write_databases(tables.read(table), table, options.output)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the files that land in an inbox."""
    job_type = STREAM_JOBS[options.job]
    if options.cost_mode is not CostMode.ONCE and job_type is not ReportRefresh:
        raise ValueError(f"{options.job} always counts each cost once")
    settings = {
        IncrementalAttribution: {"model": _build_model(options)},
        ReportRefresh: {"cost_mode": options.cost_mode},
    }
    job = job_type(
        Store(spark, options.store),
        options.source,
        options.max_files,
        **settings.get(job_type, {}),
    )
    if options.replay:
        replay(job, options.replay)
    job.start(options.every).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite each changed table as one folder, and list the folders that are no longer in use."""
    store = Store(spark, options.store)
    store.compact()
    for folder in store.unused_folders():
        print(folder)


def erase(spark: SparkSession, options: Namespace) -> None:
    """Delete inactive users from the tables, and list the folders that must be expired to be rid of them."""
    store = Store(spark, options.store)
    erase_inactive_users(store, options.cutoff).show(truncate=False)
    for folder in folders_to_expire(store):
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or a trial of a job on a folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_model(options: Namespace) -> PhaseModel:
    return PhaseModel(options.rules, tuple(options.phase_weights))


def _build_service(options: Namespace) -> ScoringService:
    return ScoringService(
        (
            last_touch_scorer
            if options.scorer == "last-touch"
            else HttpScorer(options.scorer, options.timeout)
        ),
        api_key=os.environ.get(API_KEY_ENV_VAR, ""),
        conv_type_id=options.conv_type_id,
        batch_size=options.batch_size,
        whole_journeys=options.whole_journeys,
        max_attempts=options.max_attempts,
        retry_delay=options.retry_delay,
        max_parallel=options.max_parallel,
        rules=options.rules,
        threads=options.threads,
        batches_per_save=options.batches_per_save,
    )


def _build_scorer(options: Namespace) -> PhaseModel | ScoringService:
    return _build_service(options) if options.scorer else _build_model(options)


def _read_rules(path: str) -> dict[str, Rule]:
    return decode_rules(Path(path).read_text())


def _add_date_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-date",
        help="first order date, as yyyy-MM-dd; applies only with --end-date",
    )
    parser.add_argument("--end-date", help="last order date, inclusive")


def _add_cost_mode_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cost-mode", type=CostMode, choices=list(CostMode), default=CostMode.ONCE
    )


def _add_scoring_args(parser: ArgumentParser, *, model: bool, service: bool) -> None:
    parser.add_argument(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="JSON file of redistribution rules",
    )
    if model:
        parser.add_argument(
            "--phase-weights",
            type=float,
            nargs=3,
            default=PhaseModel.weights,
            metavar="WEIGHT",
        )
    if service:
        group = parser.add_argument_group(
            "outside scorer", f"The key is read from ${API_KEY_ENV_VAR}."
        )
        group.add_argument(
            "--scorer",
            required=not model,
            help="URL of a scoring service, or 'last-touch'",
        )
        group.add_argument("--conv-type-id", default="")
        group.add_argument("--batch-size", type=int, default=ScoringService.batch_size)
        group.add_argument(
            "--whole-journeys",
            action="store_true",
            help="let batches grow rather than split journeys",
        )
        group.add_argument(
            "--max-attempts", type=int, default=ScoringService.max_attempts
        )
        group.add_argument(
            "--retry-delay",
            type=float,
            default=ScoringService.retry_delay,
            help="in seconds",
        )
        group.add_argument(
            "--timeout", type=float, default=HttpScorer.timeout, help="in seconds"
        )
        group.add_argument("--max-parallel", type=int, help="most requests in flight")
        group.add_argument(
            "--threads",
            type=int,
            default=ScoringService.threads,
            help="requests in flight per task",
        )
        group.add_argument(
            "--batches-per-save",
            type=int,
            default=ScoringService.batches_per_save,
            help="per task",
        )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="touchcredit", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Namespace], None], **required: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for name, meaning in required.items():
            options.add_argument(f"--{name}", required=True, help=meaning)
        return options

    store = "location of the store"
    csv_file = "CSV file to write or replace"
    command(setup, store=store)
    options = command(
        load, store=store, source="folder of <table>.<format>, or SQLite file or folder"
    )
    options.add_argument(
        "--format", choices=[*READ_OPTIONS, "sqlite"], default="parquet"
    )
    command(merge, store=store, source="Parquet file or folder").add_argument(
        "feed", choices=FEEDS
    )

    options = command(journeys, store=store)
    options.add_argument("--output", help="location of the export to write or replace")
    _add_date_args(options)
    _add_scoring_args(
        command(score, store=store, output="folder for the answers"),
        model=False,
        service=True,
    )
    _add_scoring_args(command(backfill, store=store), model=True, service=True)
    _add_scoring_args(command(rescore, store=store), model=False, service=True)

    options = command(run, store=store, output=csv_file)
    _add_date_args(options)
    _add_cost_mode_arg(options)
    _add_scoring_args(options, model=True, service=True)

    options = command(daily, store=store, output=csv_file)
    options.add_argument("run_id", help="name of the run, such as its date")
    options.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    _add_cost_mode_arg(options)
    _add_scoring_args(options, model=False, service=True)

    options = command(responses, store=store, source="Parquet file or folder")
    options.add_argument(
        "--on-repeat", choices=RESPONSE_POLICIES, default="replace-journey"
    )
    options = command(restore, store=store, source="JSON file or folder")
    options.add_argument(
        "--layout",
        choices=ARCHIVE_LAYOUTS,
        default="lines",
        help="`score` and `daily` write lines",
    )
    _add_cost_mode_arg(command(report, store=store, output=csv_file))
    command(dump, store=store, output="folder for the SQLite files")
    command(compact, store=store)
    command(
        erase,
        store=store,
        cutoff="users stay if they were seen on this day, as yyyy-MM-dd, or later",
    )

    options = command(
        stream, store=store, source="inbox with one folder of Parquet files per log"
    )
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--every",
        help="keep running, such as '5 minutes'; by default stop once caught up",
    )
    options.add_argument(
        "--replay", help="folder of recorded <log>.parquet to land in the inbox first"
    )
    options.add_argument("--max-files", type=int, help="most files of a log per batch")
    _add_cost_mode_arg(options)
    _add_scoring_args(options, model=True, service=False)

    options = command(query, source="folder of <table>.parquet")
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--output",
        help="new folder for the result; by default its first rows are shown",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchcredit").setLevel(logging.INFO)
    try:
        options.action(get_session(), options)
    except (ValueError, SetupError) as problem:
        raise SystemExit(f"error: {problem}") from problem

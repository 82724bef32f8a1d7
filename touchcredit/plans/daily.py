"""The daily pipeline, split into stages so that it can resume after any interruption."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from uuid import uuid4

from touchcredit.operators.report import CostMode
from touchcredit.operators.requests import numbered_touches
from touchcredit.operators.scorers import ScoringService
from touchcredit.plans.journeys import validate_journeys
from touchcredit.plans.reporting import update_report
from touchcredit.plans.scoring import (
    read_archived_responses,
    score_touches,
    store_answers,
    store_failed_batches,
)
from touchcredit.sources.archive import RESPONSES_FOLDER
from touchcredit.sources.report_csv import write_report_csv
from touchcredit.sources.store import Commit, Store
from touchcredit.tables import (
    CONVERSIONS,
    ENGAGEMENT_FLAGS,
    REPORT,
    SESSIONS,
    STORED_TABLES,
    Table,
)

log = logging.getLogger(__name__)

STAGES = ("setup", "journeys", "scoring", "credit", "reporting")
ARCHIVE_NOTE = "daily.archive"

TOUCHES = Table(
    "touches_to_score",
    {
        "conv_id": "string",
        "session_id": "string",
        "session_datetime": "timestamp_ntz",
        "channel_name": "string",
        **dict.fromkeys(ENGAGEMENT_FLAGS, "int"),
        **dict.fromkeys(["position", "length", "record_number"], "bigint"),
    },
    key=("conv_id", "session_id"),
    nullable=("channel_name", *ENGAGEMENT_FLAGS),
)


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run, identified by `run_id` (for example, the run date).

    Each stage commits its tables together with a completion marker. A run restarted with the same
    id resumes from the store alone and never pays to request archived responses again.
    """

    store: Store
    service: ScoringService
    output: str
    run_id: str
    cost_mode: CostMode = CostMode.ONCE
    retry_delay: float = 300

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the pending stages in order, up to and including `until`, and return their names.

        A failed stage is retried once. If the retry fails, later stages do not run.
        """
        notes = self.store.snapshot().notes
        pending = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if notes.get(f"daily.{stage}") != self.run_id
        ]
        for stage in pending:
            try:
                self._run_stage(stage)
            except Exception:
                log.exception(
                    "stage %s of run %s failed and is tried once more",
                    stage,
                    self.run_id,
                )
                time.sleep(self.retry_delay)
                self._run_stage(stage)
        return pending

    def _run_stage(self, stage: str) -> None:
        steps = (
            self._set_up,
            self._build_journeys,
            self._score,
            self._store_credit,
            self._report,
        )
        with self.store.commit() as commit:
            steps[STAGES.index(stage)](commit)
            commit.notes[f"daily.{stage}"] = self.run_id
            for downstream_stage in STAGES[STAGES.index(stage) + 1 :]:
                commit.notes.pop(f"daily.{downstream_stage}", None)
        log.info("stage %s of run %s is finished", stage, self.run_id)

    def _set_up(self, commit: Commit) -> None:
        commit.create(*STORED_TABLES)

    def _build_journeys(self, commit: Commit) -> None:
        sessions = commit.read(SESSIONS)
        conversions = commit.read(CONVERSIONS)
        validate_journeys(sessions, conversions)
        commit.overwrite(TOUCHES, numbered_touches(sessions, conversions))
        commit.notes[ARCHIVE_NOTE] = (
            f"{RESPONSES_FOLDER}/{self.run_id}-{uuid4().hex[:12]}"
        )

    def _score(self, commit: Commit) -> None:
        archive = f"{commit.root}/{commit.notes[ARCHIVE_NOTE]}"
        # Each daily run archives responses for every journey, so compress them to save storage.
        store_failed_batches(
            commit,
            score_touches(
                commit.read(TOUCHES), self.service, archive, compression="gzip"
            ),
        )

    def _store_credit(self, commit: Commit) -> None:
        responses = read_archived_responses(
            commit.spark, f"{commit.root}/{commit.notes[ARCHIVE_NOTE]}"
        )
        store_answers(commit, commit.read(CONVERSIONS), responses, everything=True)

    def _report(self, commit: Commit) -> None:
        update_report(commit, self.cost_mode)
        write_report_csv(commit.read(REPORT), self.output)

"""Incremental secret scanning over a history of file versions, using only built-in DataFrame functions.

Each file version is a blob identified by the SHA-256 of its content. A scan log records the rule versions
each blob has been scanned with and their findings. A run scans only the (blob, rule version) pairs
missing from the log, appends the results, and joins the findings back to every path and version.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from touchcredit.llm.columns import text_or_empty
from touchcredit.operators.skew import broadcast_if_small, salted_join
from touchcredit.sources.files import FileSystem
from touchcredit.sources.scratch import checkpoint

SCAN_LOG_SCHEMA = "blob binary, scanned array<string>, found array<struct<version: string, start: long, end: long>>"
FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost non-overlapping matches of the Java regex `pattern` whose `group` has at least `min_length` characters.

    The pattern must not match the empty string. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Fingerprint of the rule definition, so editing a rule triggers a rescan with that rule only."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
STANDARD_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
)


class BlobScanLog:
    """An append-only Parquet log of scanned blobs and their findings.

    A blob's scans and findings are written in one row, so an interrupted run can't leave a blob looking clean.
    Duplicate rows from two runs are deduplicated on read. The log stores offsets, never the secrets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = STANDARD_RULES,
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and each a kind of its own")
        self.spark = spark
        self.path = path
        self.rules = tuple(rules)

    def entries(self) -> DataFrame:
        paths = (
            [self.path] if FileSystem(self.spark, self.path).exists(self.path) else []
        )
        return self.spark.read.schema(SCAN_LOG_SCHEMA).parquet(*paths)

    def scan(
        self, file_versions: DataFrame, keys: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Scan the `text` column incrementally, update the log, and return each row's `keys`, `blob` and `findings`.

        Each finding has a `kind` and code point offsets `start` and `end` (exclusive). Findings are sorted by
        start, then by rule order. Every input row is returned, including duplicates and rows with null keys.
        Null text is treated as empty and has no findings. Texts are never truncated.
        """
        contents = file_versions.select(
            struct(*keys).alias("key"), text_or_empty().alias("text")
        )
        contents = contents.withColumn("blob", unhex(sha2("text", 256)))
        blob_refs = checkpoint(contents.drop("text"))
        self._scan_unseen(blob_refs.select("blob").distinct(), contents.drop("key"))
        joined = salted_join(
            blob_refs, checkpoint(self._findings()), "blob", "left", by="key"
        )
        findings = coalesce("findings", array().cast(FINDINGS_TYPE))
        return joined.select(
            "key.*", lower(F.hex("blob")).alias("blob"), findings.alias("findings")
        )

    def _scan_unseen(self, blobs: DataFrame, contents: DataFrame) -> None:
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("scanned")).alias("seen"))
        )
        missing_versions = array_except(self._versions, coalesce("seen", array()))
        pending = checkpoint(
            blobs.join(scanned, "blob", "left")
            .select("blob", missing_versions.alias("due"))
            .where(size("due") > 0)
        )
        if not (pending_count := pending.count()):
            return
        # For a small increment, filter with a broadcast semi-join before shuffling texts. Otherwise deduplicate first.
        pending_hinted = broadcast_if_small(pending, pending_count)
        texts = (
            contents
            if pending_hinted is pending
            else contents.join(pending_hinted, "blob", "left_semi")
        )
        self._match(
            texts.dropDuplicates(["blob"]).join(pending_hinted, "blob")
        ).write.mode("append").parquet(self.path)

    def _match(self, blobs: DataFrame) -> DataFrame:
        """Apply the rule versions listed in `due` to each blob's `text` and return scan log rows."""
        matches = [
            when(
                array_contains("due", rule.version) & col("text").rlike(rule.pattern),
                _extract_matches(rule),
            )
            for rule in self.rules
        ]
        exploded = blobs.select(
            "blob", "due", inline_outer(flatten(array_compact(array(*matches))))
        )
        cumulative_window = (
            Window.partitionBy("blob", "version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = exploded.withColumn(
            "end", F.sum(col("gap") + col("length")).over(cumulative_window)
        )
        span = struct("version", (col("end") - col("length")).alias("start"), "end")
        valid_spans = collect_list(when(col("passes"), span))
        return with_offsets.groupBy("blob", col("due").alias("scanned")).agg(
            valid_spans.alias("found")
        )

    def _findings(self) -> DataFrame:
        """Return `findings` per `blob` for the current rule versions, omitting blobs with none."""
        spans = self.entries().select("blob", inline("found"))
        current_spans = spans.withColumn(
            "rule", array_position(self._versions, col("version"))
        ).where("rule > 0")
        kinds = lit([rule.kind for rule in self.rules])
        finding = struct(
            get(kinds, col("rule").cast("int") - 1).alias("kind"), "start", "end"
        )
        sorted_findings = sort_array(
            collect_set(struct("start", "rule", finding.alias("finding")))
        )
        return current_spans.groupBy("blob").agg(
            sorted_findings["finding"].alias("findings")
        )

    @property
    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's length and preceding gap length, so offsets can be computed with a running sum."""
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("value"),
    )
    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["value"]) >= rule.min_length).alias("passes"),
        ),
    )

"""Incremental secret scanning over every historical version of a set of files, in pure Spark SQL.

Blobs are content-addressed by SHA-256. A ledger stores the findings for each (blob, rule version) pair scanned so far.
Each run scans only the pairs missing from the ledger, so duplicate and unchanged files are not rescanned, and only
new or modified rules are applied to existing blobs. The ledger stores match offsets, never the secrets themselves.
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
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from traitmill.llm.tables import WRITE_SETTINGS, attach
from traitmill.session import override_settings
from traitmill.sources.folders import Folder

_LEDGER_SCHEMA = (
    "blob_id binary, rule_version string, spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. The full match is reported if its capture group ``value_group`` has
    at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition. Any edit changes it, which prevents reuse of stale findings."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, signed JWTs, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """An append-only Parquet table of scan results.

    A scan and its findings are stored in the same row, so an interrupted run only costs recomputation. A (blob, rule
    version) pair scanned by two concurrent runs is still reported once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._folder = Folder(spark, path)
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return the ``blob_id``, ``rule_version`` and ``spans`` of every recorded scan."""
        spark = self._folder.spark
        if not self._folder.names():
            return (
                spark.range(0)
                .select(lit(None).cast(f"struct<{_LEDGER_SCHEMA}>").alias("entry"))
                .select("entry.*")
            )
        return spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.path)

    def scan(self, versions_df: DataFrame, text: str = "text") -> DataFrame:
        """Update the ledger and return ``versions_df`` with ``blob_id`` and ``findings`` columns added.

        ``text`` names the column to scan. Other columns, such as path and commit, are passed through, and nulls and
        duplicate rows are preserved. Existing ``blob_id`` and ``findings`` columns are overwritten. Each finding has
        a ``kind`` and ``start`` and ``end`` offsets in code points (end exclusive). Findings are sorted by start, then
        by rule order. Texts are scanned in full, null text is treated as empty, and empty input gives empty output.
        """
        content = coalesce(col(text).cast("string"), lit(""))
        hashed_df = versions_df.drop("findings").withColumn(
            "blob_id", unhex(sha2(content, 256))
        )
        blobs_df = hashed_df.select("blob_id", content.alias("text")).dropDuplicates(
            ["blob_id"]
        )
        with override_settings(self._folder.spark, WRITE_SETTINGS):
            self._scan_unseen(blobs_df).write.mode("append").parquet(self._folder.path)

        joined_df = attach(hashed_df, self._findings(), "blob_id")
        return joined_df.withColumn("findings", coalesce("findings", array()))

    def _scan_unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return one new ledger row per pair."""
        scanned_df = (
            self.entries()
            .groupBy("blob_id")
            .agg(collect_set("rule_version").alias("seen"))
        )
        rule_versions = lit([rule.version for rule in self.rules])
        pending_df = blobs_df.join(scanned_df, "blob_id", "left").withColumn(
            "unseen", array_except(rule_versions, coalesce("seen", array()))
        )
        scan_exprs = [
            when(
                array_contains("unseen", rule.version),
                struct(
                    lit(rule.version).alias("rule_version"),
                    _find_matches(rule, col("text")).alias("matches"),
                ),
            )
            for rule in self.rules
        ]
        matches_df = (
            pending_df.select("blob_id", inline(array(*scan_exprs)))
            .filter("rule_version IS NOT NULL")
            .select(
                "blob_id",
                "rule_version",
                posexplode_outer("matches").alias("number", "match"),
            )
        )
        match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
        offsets_df = matches_df.withColumn(
            "end", F.sum(col("match.gap") + col("match.length")).over(match_window)
        )
        span = struct((col("end") - col("match.length")).alias("start"), "end")
        return offsets_df.groupBy("blob_id", "rule_version").agg(
            collect_list(when(col("match.passes"), span)).alias("spans")
        )

    def _findings(self) -> DataFrame:
        """Return the findings per blob for the current rules, omitting blobs with no findings."""
        rule_index = array_position(
            lit([rule.version for rule in self.rules]), col("rule_version")
        ).cast("int")
        kinds = lit([rule.kind for rule in self.rules])
        spans_df = (
            self.entries()
            .select("blob_id", rule_index.alias("rule"), inline("spans"))
            .filter("rule > 0")
        )
        findings = transform(
            array_sort(collect_set(struct("start", "rule", "end"))),
            lambda span: struct(
                element_at(kinds, span.rule).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        return spans_df.groupBy("blob_id").agg(findings.alias("findings"))


def redact(text: Column, findings: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each finding in ``text`` with ``marker``, merging overlapping findings. Null text stays null."""
    # With starts and ends sorted independently, the unredacted segments lie exactly between an end and the next start.
    gap_starts = array_prepend(sort_array(findings["end"]), lit(0).cast("long"))
    gap_ends = array_append(sort_array(findings["start"]), length(text).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: array(start + 1, end - start).cast("array<int>"),
    )

    def join_segments(chars: Column) -> Column:
        segments = F.filter(gaps, lambda gap: gap[1] >= 0)
        return array_join(
            transform(
                segments, lambda gap: array_join(F.slice(chars, gap[0], gap[1]), "")
            ),
            marker,
        )

    # Slicing a character array takes constant time per character, regardless of the offset into the text.
    return when(
        size(findings) > 0, transform(array(split(text, "")), join_segments)[0]
    ).otherwise(text)


def _find_matches(rule: SecretRule, text: Column) -> Column:
    """Return an array with one struct per match, or null if there are no matches.

    Each struct holds the length of the preceding ``gap``, the match ``length``, and whether the match ``passes`` the
    rule's minimum length check.
    """
    pattern = lit(rule.pattern)
    matches = zip_with(
        regexp_extract_all(text, pattern, 0),
        regexp_extract_all(text, pattern, rule.value_group),
        lambda match, value: struct(
            length(match).alias("length"),
            (length(value) >= rule.min_length).alias("passes"),
        ),
    )
    with_gaps = zip_with(
        matches,
        split(text, pattern),
        lambda match, gap: match.withField("gap", length(gap)),
    )
    return when(text.rlike(rule.pattern), array_compact(with_gaps))

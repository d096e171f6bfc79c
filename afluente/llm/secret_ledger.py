"""Incrementally scan every version of every document for credentials, never rescanning identical content.

Each text is a content-addressed *blob*, keyed by its SHA-256. A ledger records which rule versions have scanned
each blob, and their findings. A run scans only the pairs missing from the ledger, so a new crawl scans only
new texts and a rule change reruns only that rule. Findings are then joined back to every path with that blob.
The ledger stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.llm.batches import map_batches, iter_slices
from afluente.llm.corpus import materialize, materialize_with_metrics, text_or_empty

_LEDGER_SCHEMA = "blob binary, rule_versions array<long>, findings array<struct<start:int,end:int,rule_version:long>>"


@dataclass(frozen=True)
class SecretRule:
    """Finds the leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class SecretScanResult:
    """The findings of one run and the number of (blob, rule version) pairs it scanned."""

    findings: DataFrame
    n_scanned_pairs: int


class SecretLedger:
    """A scan ledger stored in ``folder``, which is created if missing. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = storage.qualify(folder)
        storage.create_folder(self.folder)

    def entries(self) -> DataFrame:
        """Return one row per blob scan, including scans with no findings."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(
        self,
        docs: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> SecretScanResult:
        """Update the ledger for ``docs`` and ``rules``, and return the findings for every row.

        ``path`` names the columns that locate a text, such as a file and its revision. The findings contain
        those columns, ``blob_sha256`` and ``secrets``: ``kind``, ``start`` and exclusive ``end`` in code points,
        sorted by start offset and then by rule order.

        A null text is treated as the empty blob, and texts are scanned in full regardless of length. Paths may be
        null or duplicated; each row gets the findings for its own text. An empty table yields no rows. All other
        columns are dropped, regardless of name.
        """
        rules = list(dict.fromkeys(rules))
        hashed_docs = docs.select(
            F.struct(*path).alias("path"),
            F.xxhash64(*path).alias("path_hash"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
            text_or_empty().alias("text"),
        )
        paths = materialize(hashed_docs.drop("text"), "blob_paths")
        pending, metrics = materialize_with_metrics(
            self._pending(paths, rules),
            "pending_blobs",
            n_pairs="nvl(sum(size(rule_versions)), 0)",
        )
        if metrics.n_pairs:
            # Read each blob from just one of its paths, so its duplicates are not all shuffled to a single task.
            texts = hashed_docs.join(pending, ["path_hash", "blob"]).select(
                "blob", "rule_versions", "text"
            )
            new_entries = map_batches(
                texts, partial(_scan_blobs, rules), _LEDGER_SCHEMA
            )
            new_entries.write.mode("append").parquet(self.folder, compression="zstd")

        all_findings = self.entries().select(
            "blob", F.explode("findings").alias("finding")
        )
        current_findings = all_findings.filter(
            F.col("finding.rule_version").isin([rule.version for rule in rules])
        )
        blob_findings = materialize(
            current_findings.groupBy("blob").agg(
                F.collect_set("finding").alias("findings")
            ),
            "blob_findings",
        )
        report = paths.join(blob_findings, "blob", "left").select(
            "path.*",
            F.lower(F.hex("blob")).alias("blob_sha256"),
            _resolve_rule_names(F.col("findings"), rules).alias("secrets"),
        )
        return SecretScanResult(report, metrics.n_pairs)

    def _pending(self, paths: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each blob that still needs scanning, with one of its path hashes and the pending rule versions."""
        blobs = paths.groupBy("blob").agg(F.min("path_hash").alias("path_hash"))
        scanned_blobs = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending_versions = F.array_except(
            _versions(rules), F.coalesce("seen", F.array().cast("array<long>"))
        )
        blob_versions = blobs.join(scanned_blobs, "blob", "left").select(
            "blob", "path_hash", pending_versions.alias("rule_versions")
        )
        return blob_versions.filter(F.size("rule_versions") > 0)


def _versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<long>")


def _resolve_rule_names(findings: Column, rules: Sequence[SecretRule]) -> Column:
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(finding: Column) -> Column:
        rule_index = (
            F.array_position(_versions(rules), finding.rule_version) - 1
        ).cast("int")
        return F.struct(
            finding.start.alias("start"),
            rule_index.alias("rule_no"),
            finding.end.alias("end"),
        )

    def with_rule_name(finding: Column) -> Column:
        return F.struct(
            kinds[finding.rule_no].alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        )

    return F.coalesce(
        F.transform(F.sort_array(F.transform(findings, to_sort_key)), with_rule_name),
        F.array(),
    )


def _scan_blobs(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            blobs, versions, texts = batch[row_slice].columns
            findings = [
                [
                    (*span, version)
                    for version in pending_versions
                    for span in rules_by_version[version].spans(text)
                ]
                for pending_versions, text in zip(
                    versions.to_pylist(), texts.to_pylist(), strict=True
                )
            ]
            yield blobs, versions, findings

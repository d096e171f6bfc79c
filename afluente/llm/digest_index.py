"""Incremental exact deduplication against all previous batches, using a persistent digest index.

The index is a Parquet table bucketed and sorted by SHA-256 digest. Each batch is reduced to one row per
digest and sort-merge anti-joined with the index, and the new digests are appended. The index is never
shuffled or rewritten, regardless of its size. Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.llm.corpus import (
    DOC_KEY,
    document_key,
    select_documents_by_key,
    materialize,
    text_or_empty,
)

_FOLDER_PREFIX = "buckets_"


@dataclass(frozen=True)
class IndexLoadResult:
    """The result of deduplicating one batch of documents against the index."""

    docs: DataFrame
    judged: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the deduplication decision for each input row.

        ``keep_id`` is the id of the document retained for the row's text, possibly from an earlier batch.
        ``group_size`` is the number of rows in this batch with that text.
        """
        hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
        return self.judged.select("doc_id", "keep_id", "group_size", "kept", hex_digest)

    def kept_documents(self) -> DataFrame:
        """Return the retained rows with all their columns unchanged."""
        return select_documents_by_key(
            self.docs, self.judged.filter("kept").select(*DOC_KEY)
        )


class DigestIndex:
    """A digest index stored in ``folder``, created if missing. Concurrent writers are not supported.

    ``n_buckets`` applies only to a new index and defaults to the session's shuffle partitions. It sets
    the number of tasks in every later join, so choose it for the expected final size of the index.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        folder = storage.qualify(folder)
        existing = [
            name
            for name in storage.list_names(folder)
            if name.startswith(_FOLDER_PREFIX)
        ]
        if existing:
            n_buckets = int(existing[0].removeprefix(_FOLDER_PREFIX))
        self.spark = spark
        self.n_buckets = n_buckets or _get_shuffle_partitions(spark)
        location = f"{folder}/{_FOLDER_PREFIX}{self.n_buckets}"
        self.table_name = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        storage.create_folder(location)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        # Spark keeps bucketing metadata only in its catalog, so each session must register the table.
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table_name} (digest BINARY, keep_id BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"""
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with the ``keep_id`` of its retained document."""
        self.spark.catalog.refreshTable(self.table_name)
        return self.spark.table(self.table_name)

    def unseen(self, digest_groups: DataFrame) -> DataFrame:
        """Return the rows of ``digest_groups`` (one per ``digest``) not in the index, partitioned like its buckets."""
        # The observation blocks join pushdown. Without it, Spark would anti-join the duplicates before aggregating them.
        observed = self._bucketed(digest_groups).observe(
            "delivered_digests", F.count("*")
        )
        return observed.join(self.entries().hint("merge"), "digest", "left_anti")

    def deduplicate(self, docs: DataFrame) -> IndexLoadResult:
        """Append the new digests in ``docs`` to the index and determine which rows to retain.

        An already indexed text keeps its earlier document. For a new text, the row with the largest
        ``doc_id`` is retained; null ids have the lowest priority, and exactly one of any duplicate rows is kept.
        Texts must match exactly, with null treated as empty. Empty input adds nothing, and other columns
        are ignored. Idempotent: rerunning a batch, even after a partial failure, gives the same decisions.
        """
        digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
        row_id = F.monotonically_increasing_id().alias("row_no")
        doc_digests = materialize(
            docs.select(*document_key(), F.col("doc_id").cast("long"), digest, row_id),
            "digests",
        )
        digest_groups = doc_digests.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row_no", "text_hash")).alias("best"),
            F.count("*").alias("group_size"),
        )
        self.unseen(digest_groups).select("digest", "best.doc_id").write.insertInto(
            self.table_name
        )

        indexed_groups = (
            self._bucketed(digest_groups)
            .join(self.entries().hint("merge"), "digest")
            .select("*", "best.text_hash")
        )
        # The second join key forces separate shuffles, so Spark can split partitions skewed by a heavily duplicated text.
        resolved = doc_digests.join(indexed_groups, ["digest", "text_hash"])
        return IndexLoadResult(
            docs,
            resolved.withColumn(
                "kept", F.expr("row_no = best.row_no AND doc_id <=> keep_id")
            ),
        )

    def _bucketed(self, digest_groups: DataFrame) -> DataFrame:
        is_aligned = self.n_buckets == _get_shuffle_partitions(self.spark)
        return (
            digest_groups
            if is_aligned
            else digest_groups.repartition(self.n_buckets, "digest")
        )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

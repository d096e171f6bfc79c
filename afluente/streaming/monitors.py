"""Stateful streaming aggregations, kept in Spark's state store and upserted into a table.

Neither monitor sets a watermark, because late data must always be counted. The state store holds one
row per layout, or per state and month, so it does not grow with the number of input rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from afluente.functions.names import file_format
from afluente.sinks.keyed import KeyedTable
from afluente.sources.tabular import probe_files
from afluente.stages import run_concurrently
from afluente.streaming.inbox import foreach_batch

LAYOUT_KEY = ["encoding", "sep", "names"]


def create_monitor_session(spark: SparkSession, n_partitions: int = 4) -> SparkSession:
    """Create a separate session with few shuffle partitions for reading a monitor's stream.

    Spark keeps one state store per shuffle partition and commits each in every micro-batch. Input is
    partially aggregated before the shuffle, so a few stores are enough regardless of cluster size.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    return session


@dataclass(frozen=True)
class LayoutMonitor:
    """Track the layouts of incoming CSV files in ``register``, and add one row to ``alerts`` per new layout.

    ``files`` has ``path``, ``staged_at`` and ``content``.
    """

    files: DataFrame
    folder: str

    @cached_property
    def register(self) -> KeyedTable:
        return KeyedTable(
            self.files.sparkSession, f"{self.folder}/register", LAYOUT_KEY
        )

    @cached_property
    def alerts(self) -> KeyedTable:
        return KeyedTable(self.files.sparkSession, f"{self.folder}/alerts", LAYOUT_KEY)

    def writer(self) -> DataStreamWriter:
        readable = probe_files(self.files.filter(file_format("path") == "csv")).filter(
            "error IS NULL"
        )
        layouts = readable.groupBy(*LAYOUT_KEY).agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(staged_at) AS first_seen"),
            F.expr("max(staged_at) AS last_seen"),
            F.expr("min(struct(staged_at, path)).path AS first_path"),
        )
        return foreach_batch(layouts, self.folder, self.process)

    def process(self, layouts: DataFrame, batch_id: int) -> None:
        candidate_alerts = layouts.select(
            *LAYOUT_KEY,
            "first_path",
            "first_seen",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        try:
            # Materialize the batch before the two concurrent writes so the state store is updated only once.
            layouts.persist().count()
            run_concurrently(
                layouts.sparkSession,
                lambda: self.alerts.replace(self.alerts.unknown(candidate_alerts)),
                lambda: self.register.replace(layouts),
            )
        finally:
            layouts.unpersist()


@dataclass(frozen=True)
class MonthlySpend:
    """Aggregate incoming billed ``items`` into hospital spending per state and month, upserted into ``table``.

    An item is late if it is published more than ``late_after_days`` after the start of its reference month.
    """

    items: DataFrame
    folder: str
    late_after_days: int = 90

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.items.sparkSession, f"{self.folder}/spend", ["state", "ref_month"]
        )

    def writer(self) -> DataStreamWriter:
        monthly_totals = self.items.groupBy(*self.table.keys).agg(
            F.expr("count(*) AS n_items"),
            F.expr(
                f"count_if(datediff(to_date(published_at), ref_month) > {self.late_after_days}) AS n_late"
            ),
            F.expr("nvl(sum(amount), 0) AS amount"),
            F.expr("nvl(sum(paid), 0) AS paid"),
            F.expr("max(published_at) AS last_published"),
        )
        return foreach_batch(monthly_totals, self.folder, self.process)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        self.table.replace(updates)

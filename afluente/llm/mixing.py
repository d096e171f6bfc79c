"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents, shuffled and enqueued once per epoch. A document's virtual finish
time is its queue's running token total divided by the source's target. When sorted by finish time,
every prefix of the stream has the target proportions, and the mix is the prefix that fits the budget.

No source is sorted in a single task, and the sources table is never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    document_key,
    select_documents_by_key,
    materialize,
    text_or_empty,
)
from afluente.operators.ordered import with_running_total

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Using on the order of sqrt(n) range buckets keeps both the bucket size and the bucket count small.
_RANGES_PER_ROOT = 4


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``schedule`` has one narrow row per sampled copy of a document."""

    docs: DataFrame
    source: str
    members: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return each document's ``size``, tokens ``taken`` and ``copies``, with its source's ``source_size`` and ``target``."""
        copy_counts = self.schedule.groupBy(*DOC_KEY).agg(F.count("*").alias("copies"))
        with_copies = self.members.join(copy_counts, DOC_KEY, "left").fillna(
            0, ["copies"]
        )
        sampled_tokens = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            "source",
            "copies",
        )

    def documents(self, *schedule_columns: str) -> DataFrame:
        """Return one row per sampled copy of a document, with ``schedule_columns`` added.

        The available columns are ``epoch``, ``finish`` and ``token_offset``, the position in the training stream.
        """
        return select_documents_by_key(
            self.docs, self.schedule.select(*DOC_KEY, *schedule_columns), self.source
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus's tokens, sampling each document at most ``max_epochs`` times.

    The budget is allocated to sources by weight. Any shortfall is redistributed to the other sources in the
    same way; if all are exhausted, the mix stays below the budget. ``size`` is a row's token count and defaults
    to its word count. The result depends only on the rows and ``seed``, not on partitioning.

    Rows with a null source are grouped as one source. Documents with null or zero size and sources with no weight
    are never sampled. Rows with the same id, source and text are deduplicated. Ties in finish time are
    broken by id, nulls last. An empty table yields an empty mix, and other columns pass through.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    row_sizes = docs.select(
        *document_key(source),
        "doc_id",
        F.col(source).alias("source"),
        size.cast("long").alias("size"),
    )
    doc_sizes = materialize(
        row_sizes.groupBy(*DOC_KEY, "doc_id", "source").agg(
            F.max("size").alias("size")
        ),
        "sizes",
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(weight_fn(source_totals), "sources")

    corpus_totals = sources.selectExpr(
        "nvl(sum(source_size), 0) AS size", "nvl(sum(n_docs), 0) AS n_docs"
    ).first()
    budget = budget_share * corpus_totals.size
    targets = sources.withColumn(
        "target", _compute_target_tokens(sources, budget, max_epochs)
    ).withColumnRenamed("source", "of")
    docs_with_targets = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")

    queue = materialize(
        _compute_virtual_finish_times(docs_with_targets, max_epochs, seed), "queue"
    )
    schedule = materialize(
        _truncate_to_budget(queue, budget, corpus_totals.n_docs * max_epochs),
        "schedule",
    )
    return MixPlan(docs, source, docs_with_targets, schedule)


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches rows with a null source."""
    weight = F.lit(float(default_weight))
    for name, value in weights.items():
        weight = F.when(
            F.col("source").eqNullSafe(F.lit(name)), float(value)
        ).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        partitioned = sources.withColumn(
            "unnamed", F.isnull("source")
        ).repartitionByRange("unnamed", "source")
        with_partition_id = materialize(
            partitioned.withColumn("part", F.spark_partition_id()), "ordered_sources"
        )
        ranked = with_running_total(
            with_partition_id, [], ["unnamed", "source"], "part", "1"
        )
        weight_index = ((F.col("running") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
        )

    return assign_weights


def _compute_target_tokens(
    sources: DataFrame, budget: float, max_epochs: int
) -> Column:
    """Compute each source's token target by water-filling: a shared level times its weight, capped at its capacity.

    The level increases as sources are exhausted. Each iteration runs one aggregation over the sources.
    """
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = capacity <= level * weight
        totals = sources.filter(weight > 0).agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        )
        exhausted_tokens, active_weight = totals.first()
        next_level = (
            (budget - (exhausted_tokens or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            return F.when(
                weight > 0, F.least(capacity.cast("double"), level * weight)
            ).otherwise(0.0)
        level = next_level


def _compute_virtual_finish_times(
    docs_with_targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    doc_epochs = docs_with_targets.filter("size > 0 AND target > 0").withColumn(
        "epoch", epochs
    )
    random_offset = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", *DOC_KEY), 24) / 2.0**40
    )
    shuffled = doc_epochs.select(
        *DOC_KEY,
        "epoch",
        "size",
        "source",
        "target",
        "n_docs",
        (F.col("epoch") + random_offset).alias("turn"),
    )
    bucket_expr = f"floor(turn * {_RANGES_PER_ROOT} * sqrt(n_docs))"
    queued = with_running_total(
        shuffled, ["source"], ["turn", *DOC_KEY], bucket_expr, "size"
    )
    return queued.selectExpr(*DOC_KEY, "epoch", "size", "running / target AS finish")


def _truncate_to_budget(queue: DataFrame, budget: float, max_rows: int) -> DataFrame:
    """Sort the queue in buckets of virtual time and keep the rows whose running token total fits the budget."""
    # Token density is uniform until virtual time 1, when all targets are met, and decreases after that.
    bucket_expr = f"floor(IF(finish <= 1, finish, 1 + ln(finish)) * {_RANGES_PER_ROOT * math.isqrt(max_rows)})"
    stream = with_running_total(
        queue, [], ["finish", *DOC_KEY, "epoch"], bucket_expr, "size"
    )
    return stream.filter(F.col("running") <= budget).selectExpr(
        *queue.columns, "running - size AS token_offset"
    )

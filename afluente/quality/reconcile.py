"""Reconcile a merged table of events with the merged table of their line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.functions.values import parse_amount
from afluente.sources.tabular import scan_named

# Columns shared by events and items: event ID, state, month and total.
EVENT_COLUMNS = ("id_evento", "uf", "competencia", "vl_total")


def reconcile_events(files: DataFrame, is_event: Column) -> DataFrame:
    """Reconcile events with their items per dataset, ``uf`` and ``competencia``.

    ``files`` comes from ``build_data_file_table``. Events and items are published separately, so a missing
    or duplicated file shows up as a mismatch. Of ``n_events`` distinct events, ``n_with_items`` have items
    in the same state and month, and ``n_balanced`` have equal totals on both sides. ``n_missing_events``
    counts events that appear only in the items. Both tables go through a single aggregation instead of
    a join, so an event with many items does not become a hot key.
    """
    *key_columns, total_column = EVENT_COLUMNS
    rows = scan_named(files, EVENT_COLUMNS)
    parsed = rows.select(
        "dataset",
        *(F.trim(rows["row"][name]).alias(name) for name in key_columns),
        parse_amount(F.trim(rows["row"][total_column])).alias("amount"),
        is_event.alias("is_event"),
    )
    events = (
        parsed.filter("id_evento != ''")
        .groupBy("dataset", *key_columns)
        .agg(
            F.expr("bool_or(is_event) AS published"),
            F.expr("bool_or(NOT is_event) AS itemised"),
            F.expr("sum(amount) FILTER (WHERE is_event) AS event_amount"),
            F.expr("sum(amount) FILTER (WHERE NOT is_event) AS item_amount"),
        )
    )
    return events.groupBy("dataset", "uf", "competencia").agg(
        F.expr("count_if(published) AS n_events"),
        F.expr("count_if(published AND itemised) AS n_with_items"),
        F.expr("count_if(event_amount = item_amount) AS n_balanced"),
        F.expr("count_if(NOT published) AS n_missing_events"),
        F.expr("CAST(nvl(sum(event_amount), 0) AS DECIMAL(24, 2)) AS event_amount"),
        F.expr("CAST(nvl(sum(item_amount), 0) AS DECIMAL(24, 2)) AS item_amount"),
    )

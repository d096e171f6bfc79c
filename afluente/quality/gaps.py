"""Detect missing months in published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afluente.stages import materialize

# Captures the prefix (group 1) and the first run of exactly six digits that is a valid 20yyMM month (group 2).
_FIRST_MONTH_PATTERN = r"(?s)\A(.*?)(?<![0-9])(20[0-9]{2}(?:0[1-9]|1[0-2]))(?![0-9])"


def find_missing_months(files: DataFrame) -> DataFrame:
    """Return the date range and missing months of each source's monthly series, based on ``rel_path``.

    A series is a file name with its yyyyMM replaced by an asterisk; folders are ignored.
    """
    file_name = F.substring_index("rel_path", "/", -1)
    file_months = files.select(
        "source_id",
        F.regexp_replace(file_name, _FIRST_MONTH_PATTERN, "$1*").alias("series"),
        F.regexp_extract(file_name, _FIRST_MONTH_PATTERN, 2).alias("month"),
    )
    series = (
        file_months.filter("month != ''")
        .groupBy("source_id", "series")
        .agg(F.expr("collect_set(month) AS months"))
    )
    return series.selectExpr(
        "source_id",
        "series",
        "array_min(months) AS first_month",
        "array_max(months) AS last_month",
        "bigint(size(months)) AS n_months",
        """array_except(
            CAST(filter(sequence(int(first_month), int(last_month)), n -> n % 100 BETWEEN 1 AND 12) AS ARRAY<STRING>),
            months) AS missing""",
    )


def compute_monthly_completeness(items: DataFrame) -> DataFrame:
    """Summarize billed items per state and month over the full date range, including empty months.

    Returns the item count, the count with all key fields populated, the month-over-month volume change,
    and the days from month end to first publication.
    """
    is_complete_sql = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("stay_id", "table_code", "procedure_code", "quantity", "amount")
    )
    monthly_stats = materialize(
        items.filter("state IS NOT NULL AND ref_month IS NOT NULL")
        .groupBy("state", F.expr("trunc(ref_month, 'month') AS ref_month"))
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr(f"count_if({is_complete_sql}) AS n_complete"),
            F.expr("min(published_at) AS first_published"),
        )
    )
    month_range = monthly_stats.selectExpr(
        "sequence(min(ref_month), max(ref_month), INTERVAL 1 MONTH)"
    ).scalar()
    states = monthly_stats.select("state").distinct().withColumn("span", month_range)
    date_spine = states.selectExpr("state", "explode(span) AS ref_month")
    return (
        date_spine.join(monthly_stats, ["state", "ref_month"], "left")
        .fillna(0)
        .withColumn(
            "n_before",
            F.lag("n_items").over(Window.partitionBy("state").orderBy("ref_month")),
        )
        .selectExpr(
            "state",
            "ref_month",
            "n_items",
            "n_complete",
            "try_divide(n_items - n_before, n_before) AS volume_change",
            "datediff(to_date(first_published), last_day(ref_month)) AS delay_days",
        )
    )

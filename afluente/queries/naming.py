"""Jobs that parse and classify URLs and file names without fetching or opening the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from afluente.functions import names, text, urls
from afluente.operators.merge import with_merge_groups
from afluente.queries.tables import Tables


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalog URL into scheme, host, path, file name, stem and suffix."""
    parts = Tables(spark, data_dir)["catalog_sources"].select(
        "source_id",
        urls.scheme("url").alias("scheme"),
        urls.host("url").alias("host"),
        urls.path("url").alias("path"),
        urls.url_name("url").alias("name"),
    )
    return parts.withColumns({"stem": urls.stem("name"), "suffix": urls.suffix("name")})


def source_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalog URL as an archive, a tabular file, an FTP folder, a listing, or invalid."""
    kinds = Tables(spark, data_dir)["catalog_sources"].select(
        "source_id", names.source_kind("url").alias("kind")
    )
    return kinds.selectExpr("*", "kind IS NOT NULL AS valid")


def name_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each known file name is a data dictionary, has a supported format, and should be kept."""
    tables = Tables(spark, data_dir)
    paths = (
        tables["manifest_rows"]
        .selectExpr("caminho_relativo AS path")
        .union(tables["ftp_entries"].select("name"))
    )
    flagged_paths = paths.distinct().withColumns(
        {
            "is_dictionary": names.is_dictionary("path"),
            "is_supported": names.is_supported(urls.last_segment("path")),
        }
    )
    return flagged_paths.selectExpr("*", "is_supported AND NOT is_dictionary AS keep")


def name_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each run name and slugify it for use as a folder or table name."""
    catalog = Tables(spark, data_dir)["catalog_sources"]
    unaccented = catalog.select(
        "source_id", text.fold_accents("run_name").alias("folded")
    )
    return unaccented.withColumn("slug", text.join_with_underscores("folded"))


def group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge group and output slug for each manifest line."""
    return with_merge_groups(Tables(spark, data_dir)["manifest_rows"]).select(
        "line_id", "grupo_mescla", "merge_slug"
    )

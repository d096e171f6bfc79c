"""Jobs that discover source files using only directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.functions.names import KIND_FTP_FOLDER, KIND_HTTP_LISTING, source_kind
from afluente.functions.urls import ensure_trailing_slash
from afluente.operators.crawl import discover_files
from afluente.operators.links import extract_links, classify_links_by_root
from afluente.quality.gaps import find_missing_months
from afluente.queries.tables import Tables
from afluente.session import work_folder
from afluente.stages import save_table
from afluente.tasks import ensure_parallelism


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and resolve the links on each listing page, flagging those that point to folders."""
    links = _links(Tables(spark, data_dir))
    return links.selectExpr(
        "url AS page_url",
        "link_no",
        "href",
        "target",
        "endswith(href, '/') AS is_folder",
    )


def link_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the links under each listing source as in scope for a crawl or excluded, with the reason."""
    tables = Tables(spark, data_dir)
    roots = _sources(tables, KIND_HTTP_LISTING).select(
        "source_id", ensure_trailing_slash("url").alias("root")
    )
    classified_links = classify_links_by_root(roots, _links(tables))
    return classified_links.selectExpr(
        "source_id", "url AS page_url", "link_no", "verdict", "rel_path"
    )


def http_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tabular files and archives under each HTTP listing source. Page errors are also persisted."""
    return _crawl_sources(Tables(spark, data_dir), KIND_HTTP_LISTING)


def ftp_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tabular files and archives under each FTP folder source."""
    return _crawl_sources(Tables(spark, data_dir), KIND_FTP_FOLDER)


def publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each monthly series of listed files."""
    return find_missing_months(
        _crawl_sources(Tables(spark, data_dir), KIND_HTTP_LISTING, KIND_FTP_FOLDER)
    )


def _links(tables: Tables) -> DataFrame:
    return extract_links(
        ensure_parallelism(
            tables["listing_pages"].filter("status = 200").select("url", "html"), "url"
        )
    )


def _sources(tables: Tables, *kinds: str) -> DataFrame:
    return (
        tables.data_sources()
        .withColumn("kind", source_kind("url"))
        .filter(F.col("kind").isin(*kinds))
    )


def _crawl_sources(tables: Tables, *kinds: str) -> DataFrame:
    results = discover_files(
        _sources(tables, *kinds).select("source_id", "url", "kind"),
        tables.servers().walk,
        kinds,
    )
    saved_results = save_table(results, work_folder(tables.spark, "crawl"))
    return saved_results.filter("error IS NULL").select("source_id", "url", "rel_path")

"""Command-line interface: ``python -m afluente {load,merge,compact,download,catalog} ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente.operators.unpack import MAX_ZIP_DEPTH
from afluente.plans.catalog import download_raw, load_catalog
from afluente.plans.compact import compact_outputs
from afluente.plans.ingest import ingest, sources_from_urls
from afluente.plans.load import ingest_and_merge
from afluente.plans.merge import NothingRead, merge_manifests
from afluente.queries.tables import Tables
from afluente.session import build_session
from afluente.sources.live import Live
from afluente.sources.remote import Remote

_MAX_REPORT_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.command(build_session(), args).show(_MAX_REPORT_ROWS, truncate=False)
    except (NothingRead, ValueError) as error:
        parser.exit(1, f"afluente: {error}\n")


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = sources_from_urls(spark, args.urls, args.dataset)
    options = {
        "remote": _remote(spark, args),
        "name": args.name,
        "max_zip_depth": args.max_zip_depth,
    }
    if args.output is None:
        return ingest(sources, args.staging, **options).manifest_files.drop("size")
    return ingest_and_merge(
        sources, args.staging, args.output, **_get_merge_options(args), **options
    ).merge.groups()


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"dataset": args.dataset, "name": args.name, **_get_merge_options(args)}
    return merge_manifests(spark, args.manifests, args.output, **options).groups()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parts = compact_outputs(spark, args.output).parts()
    return parts.groupBy("dataset", "merge_slug").agg(
        F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


def _run_download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = sources_from_urls(spark, args.urls, args.dataset)
    requests = sources.withColumn("save_as", F.lit(args.save_as).cast("string"))
    downloads = download_raw(requests, args.output, _remote(spark, args))
    return downloads.select("url", "file_name", "status", "n_bytes", "error")


def _run_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {
        "remote": _remote(spark, args),
        "name": args.name,
        "max_zip_depth": args.max_zip_depth,
    }
    catalog = spark.read.parquet(args.catalog)
    return load_catalog(
        catalog, args.staging, args.output, **_get_merge_options(args), **options
    ).report()


def _get_merge_options(args: argparse.Namespace) -> dict[str, object]:
    return {"mode": args.mode, "verify_encoding": args.verify_encoding}


def _remote(spark: SparkSession, args: argparse.Namespace) -> Remote:
    return (
        Tables(spark, args.snapshot).servers()
        if args.snapshot
        else Live(connections=args.connections)
    )


def _build_parser() -> argparse.ArgumentParser:
    dataset, network, staging, merging = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    dataset.add_argument(
        "--dataset", default="", help="subfolder of the output folder to use"
    )
    network.add_argument(
        "--connections",
        type=int,
        default=Live.connections,
        help="tasks that ask each host",
    )
    network.add_argument(
        "--snapshot",
        help="folder of recorded server answers to use instead of the network",
    )
    staging.add_argument(
        "--staging",
        required=True,
        help="folder for downloads, extracted files and manifests",
    )
    staging.add_argument(
        "--max-zip-depth",
        type=int,
        default=MAX_ZIP_DEPTH,
        help="how deep archives may nest",
    )
    merging.add_argument(
        "--name", help="names the job; run it again under the same name to resume it"
    )
    merging.add_argument(
        "--mode",
        choices=["append", "overwrite"],
        default="append",
        help="for outputs that exist",
    )
    merging.add_argument(
        "--verify-encoding",
        action="store_true",
        help="check each file's encoding on all its bytes",
    )

    parser = argparse.ArgumentParser(
        prog="afluente", description="Turn open-data files into consolidated tables."
    )
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load",
        parents=[dataset, network, staging, merging],
        help="download, unpack and merge",
    )
    load.add_argument(
        "urls",
        nargs="+",
        help="ZIP archives, table files, HTTP listings or FTP folders",
    )
    load.add_argument(
        "--output", help="folder for the merged outputs; without it, nothing is merged"
    )
    load.set_defaults(command=_run_load)

    merge = subparsers.add_parser(
        "merge", parents=[dataset, merging], help="merge files that are already staged"
    )
    merge.add_argument("manifests", nargs="+", help="manifest files")
    merge.add_argument(
        "--output",
        help="folder for the merged outputs; by default the first manifest's",
    )
    merge.set_defaults(command=_run_merge)

    compact = subparsers.add_parser(
        "compact", help="give each merged output one header and few files"
    )
    compact.add_argument("output", help="folder of the merged outputs")
    compact.set_defaults(command=_run_compact)

    download = subparsers.add_parser(
        "download", parents=[dataset, network], help="save files as they are"
    )
    download.add_argument("urls", nargs="+", help="HTTP(S) files")
    download.add_argument("--output", required=True, help="folder to save into")
    download.add_argument(
        "--save-as", help="file name; by default the URL's last segment"
    )
    download.set_defaults(command=_run_download)

    catalog = subparsers.add_parser(
        "catalog", parents=[network, staging, merging], help="load a whole catalog"
    )
    catalog.add_argument(
        "catalog", help="Parquet table with source_id, dataset, role and url"
    )
    catalog.add_argument(
        "--output",
        required=True,
        help="folder for each dataset's outputs and dictionaries",
    )
    catalog.set_defaults(command=_run_catalog)
    return parser

"""Download files into staging."""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from afluente import storage
from afluente.functions.names import is_supported
from afluente.functions.text import safe_segment
from afluente.session import generate_unique_name
from afluente.sources.remote import Remote
from afluente.stages import (
    MAX_WAVES,
    is_saved,
    materialize_with_counts,
    read_table,
    save_table,
)

FILES_PER_BATCH = 500_000
IS_STAGED_ARCHIVE = "error IS NULL AND format = 'zip'"

# File systems limit paths to about 4,096 bytes, including the run folder and the file name.
_MAX_FOLDER_BYTES = 3_700
_RECOVERED_PREFIX = "recovered_"


class DownloadResult(NamedTuple):
    """The ``receipts`` of all download requests, and the count and total size of archives to extract."""

    receipts: DataFrame
    n_archives: int
    archive_bytes: int


def with_staging_path(files: DataFrame) -> DataFrame:
    """Add a staging ``path`` under each file's ``run_folder`` that mirrors its ``rel_path``.

    Paths are unique and cannot escape the run folder. Files are staged under ``downloads``; URLs with
    a query string, and URLs whose path would collide with an earlier one, go to sibling directories.
    A folder named like a supported file (ignoring trailing underscores) gets an extra underscore.
    Only folders that would exceed the path length limit are flattened into the file name.
    """

    def escape_folder_name(name: Column) -> Column:
        return F.when(
            is_supported(F.rtrim(name, F.lit("_"))), F.concat(name, F.lit("_"))
        ).otherwise(name)

    folders = F.transform(
        F.transform(F.expr("slice(segments, 1, size(segments) - 1)"), safe_segment),
        escape_folder_name,
    )
    n_fitting_expr = f"""aggregate(
        folders, named_struct('n', 0, 'bytes', octet_length(run_folder)),
        (so_far, name) -> named_struct(
            'n', so_far.n + int(so_far.bytes + octet_length(name) < {_MAX_FOLDER_BYTES}),
            'bytes', so_far.bytes + octet_length(name) + 1)).n"""
    file_name = safe_segment(
        F.expr("array_join(slice(segments, n_fitting + 1, size(segments)), '/')")
    )
    collision_window = Window.partitionBy(
        "source_id", F.lower("mirrored"), "query"
    ).orderBy("url")
    download_dir = F.expr(
        "concat_ws('_', 'downloads', md5(query), string(nullif(spelling, 1)))"
    )
    return (
        files.selectExpr(
            "*",
            "regexp_substr(url, '[?][^#]*') AS query",
            "split(rel_path, '/') AS segments",
        )
        .withColumn("folders", folders)
        .withColumn("n_fitting", F.expr(n_fitting_expr))
        .select(
            *files.columns,
            "query",
            F.concat_ws("/", F.slice("folders", 1, "n_fitting"), file_name).alias(
                "mirrored"
            ),
        )
        .withColumn("spelling", F.row_number().over(collision_window))
        .select(
            *files.columns,
            F.concat_ws("/", "run_folder", download_dir, "mirrored").alias("path"),
        )
    )


def download_files(
    requests: DataFrame,
    n_requests: int,
    remote: Remote,
    receipts_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    retry_failed: bool = True,
) -> DownloadResult:
    """Download each request's ``url`` to its ``path``. Its receipt adds ``n_bytes``, ``sha256`` and ``error``.

    Receipts are saved to ``receipts_folder`` after each batch. Rerunning with the same folder resumes
    the download: it processes the requests that have no receipt yet and, with ``retry_failed``, those
    that failed.
    """
    totals = Counter()
    metrics = (
        F.expr(f"count_if({IS_STAGED_ARCHIVE}) AS n_archives"),
        F.expr(f"nvl(sum(IF({IS_STAGED_ARCHIVE}, n_bytes, 0)), 0) AS archive_bytes"),
    )
    batch_paths = (
        f"{receipts_folder}/{name}" for name in storage.list_names(receipts_folder)
    )
    receipts = [
        read_table(requests.sparkSession, batch_path)
        for batch_path in batch_paths
        if is_saved(batch_path)
    ]
    if receipts:
        existing_receipts = _drop_recovered_failures(receipts)
        if retry_failed:
            retried = remote.download(
                existing_receipts.filter("error IS NOT NULL").select(requests.columns)
            )
            recovered, counts = materialize_with_counts(
                retried.filter("error IS NULL"), files="true"
            )
            if counts["files"]:
                receipts.append(
                    save_table(
                        recovered,
                        f"{receipts_folder}/{_RECOVERED_PREFIX}{generate_unique_name()}",
                    )
                )
                existing_receipts = _drop_recovered_failures(receipts)
        receipts, requests = [existing_receipts], requests.join(
            existing_receipts.select("path"), "path", "left_anti"
        )
        n_requests = requests.count()
        totals.update(existing_receipts.select(*metrics).first().asDict())
    n_batches = min(math.ceil(n_requests / files_per_batch), MAX_WAVES) or int(
        not receipts
    )
    for batch_id in range(n_batches):
        batch = (
            requests
            if n_batches == 1
            else requests.filter(
                f"pmod(xxhash64(source_id, url), {n_batches}) = {batch_id}"
            )
        )
        observation = Observation()
        batch_receipts = remote.download(batch).observe(observation, *metrics)
        receipts.append(
            save_table(batch_receipts, f"{receipts_folder}/{generate_unique_name()}")
        )
        totals.update(observation.get)
    return DownloadResult(reduce(DataFrame.unionByName, receipts), **totals)


def count_recoveries(receipts_folder: str) -> int:
    """Count the retries that recovered files. Each one invalidates results derived from earlier downloads."""
    recovery_names = (
        name
        for name in storage.list_names(receipts_folder)
        if name.startswith(_RECOVERED_PREFIX)
    )
    return sum(is_saved(f"{receipts_folder}/{name}") for name in recovery_names)


def _drop_recovered_failures(batches: list[DataFrame]) -> DataFrame:
    receipts = reduce(DataFrame.unionByName, batches)
    succeeded = receipts.filter("error IS NULL")
    return succeeded.unionByName(
        receipts.filter("error IS NOT NULL").join(
            succeeded.select("path"), "path", "left_anti"
        )
    )

"""Tests for ingestion through the network clients, using fake in-memory servers and synthetic files."""

from __future__ import annotations

import hashlib
from datetime import datetime
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from afluente import (
    Ingest,
    NothingRead,
    Refresh,
    ingest,
    ingest_and_merge,
    sources_from_urls,
)
from afluente.operators.crawl import LOOP_ERROR
from afluente.operators.fetch import with_staging_path
from afluente.operators.links import resolve
from afluente.plans.refresh import STORE_KEY
from afluente.queries import ingestion
from afluente.sinks.keyed import KeyedTable
from afluente.stages import save_table
from tests.builders import xlsx_of, build_zip
from tests.compare import assert_same_rows
from tests.fake_servers import FakeSite

WEB = "https://data.example"
FTP = "ftp://data.example:2121"


@pytest.fixture
def site(tmp_path):
    files = {
        "/pub/2024/São Paulo/x_DET.zip": build_zip(("a.csv", "n\n1\n")),
        "/pub/2024/flaky_DET.csv": b"n\n2\n",
        "/pub/100%25 #1_DET.csv": b"n\n3\n",
        "/pub/cut_DET.csv": b"n\n4\n",
        "/pub/Dicionário.csv": b"variavel\nn\n",
        "/pub/notes.pdf": b"",
        "/private/secret_DET.csv": b"n\n5\n",
        "/book.xlsx": xlsx_of([["N"], [6]]),
    }
    return FakeSite(files, tmp_path / "requests.log")


def values(df):
    return sorted(row.n for row in df.collect())


@pytest.mark.parametrize(
    ("server", "typed_listings"), [(WEB, True), (FTP, True), (FTP, False)]
)
def test_mirrors_directory_tree_and_records_failures(
    spark, site, tmp_path, server, typed_listings
):
    sources_df = sources_from_urls(
        spark, [f"{server}/pub", f"{server}/gone/", "sftp://data.example/a.csv"]
    )
    load = ingest(sources_df, tmp_path, remote=site.remote(typed_listings), name="run")

    download_dir = tmp_path / "run/1/downloads"
    staged_files = {
        f"/pub/{path.relative_to(download_dir)}": path.read_bytes()
        for path in download_dir.rglob("*")
        if path.is_file()
    }
    assert staged_files == dict(list(site.files.items())[:3])
    assert_same_rows(
        load.outcomes.select("source_id", "stage", "status").collect(),
        [
            (1, "fetch", "ignored"),
            (1, "fetch", "error"),
            (2, "listing", "error"),
            (3, "source", "error"),
        ],
    )
    assert [
        len(path.read_text().splitlines())
        for path in sorted(tmp_path.glob("run/*/manifesto_arquivos.csv"))
    ] == [4, 1, 1]
    requests = site.requests()
    assert not any(
        word in request
        for request in requests
        for word in ("private", "Dicion", "notes")
    )
    assert (
        requests.count("GET /pub/") <= 1 and requests.count("GET /pub/cut_DET.csv") == 3
    )
    assert requests.count("LOGIN") == requests.count("CLOSE")


def test_download_fails_fast_on_unknown_hosts_and_rejects_file_urls(
    spark, site, tmp_path
):
    urls = [
        f"file://localhost{site.log}",
        *(f"https://nowhere.example/{i}.csv" for i in range(20)),
    ]
    rows = [(url, str(tmp_path / f"files/{i}")) for i, url in enumerate(urls)]
    results = (
        site.remote()
        .download(spark.createDataFrame(rows, "url string, path string"))
        .collect()
    )
    assert len(results) == 21 and all(row.error for row in results)
    assert len(site.requests()) <= site.remote().connections
    assert not list((tmp_path / "files").iterdir())


def test_download_tolerates_transient_dns_failure_and_limits_connections_per_host(
    spark, site, tmp_path
):
    hosts = ["shaky.example", *(f"host{i}.example" for i in range(6))]
    rows = [
        (host, f"https://{host}/book.xlsx?{i}", str(tmp_path / f"{host}/{i}"))
        for host in hosts
        for i in range(20)
    ]
    results = site.remote().download(
        spark.createDataFrame(rows, "host string, url string, path string")
    )
    results = results.withColumn("task", F.spark_partition_id()).collect()
    assert [row.error for row in results if row.host == "shaky.example"] == [None] * 20
    assert {
        len({row.task for row in results if row.host == host}) for host in hosts
    } == {site.remote().connections}
    assert len({row.task for row in results}) > site.remote().connections


def test_crawl_lists_deep_tree_and_stops_on_directory_loop(spark, site, tmp_path):
    folders = [f"level{i}" for i in range(70)]
    site.files[f"/{'/'.join(folders)}/deepest.csv"] = b"n\n1\n"
    sources_df = sources_from_urls(
        spark, [f"{WEB}/mirror/", f"{WEB}/{'/'.join(folders[:61])}/"]
    )
    assert_same_rows(
        Ingest(sources_df, tmp_path, remote=site.remote())
        .offered.select("url", "error")
        .collect(),
        [
            (f"{WEB}/mirror/mirror/", LOOP_ERROR),
            (f"{WEB}/{'/'.join(folders)}/deepest.csv", None),
        ],
    )


def test_staging_paths_avoid_collisions_and_preserve_folder_structure(spark, tmp_path):
    folders = ["d", "D", "d.zip", "d.zip_", "d.zip__", "x.csv", "..", "", "é" * 150]
    names = [
        "x.csv",
        "X.csv",
        "_x.csv",
        f"{hashlib.md5(b'_x.csv').hexdigest()[:16]}-_x.csv",
    ]
    long_path = "folder/" * 100 + "x.csv"
    overlong_prefix = "folder/" * 900
    paths = [
        "/".join(path)
        for depth in range(3)
        for path in product(*[folders] * depth, names)
    ]
    paths += [long_path, f"{overlong_prefix}x.csv", f"{overlong_prefix}folder/x.csv"]
    rows = [(1, f"{WEB}/{i}", path, str(tmp_path)) for i, path in enumerate(paths)]
    files_df = spark.createDataFrame(
        rows, "source_id long, url string, rel_path string, run_folder string"
    )
    staging_paths = {
        row.rel_path: Path(row.path) for row in with_staging_path(files_df).collect()
    }
    for path in staging_paths.values():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch(exist_ok=False)
        assert path.resolve().is_relative_to(tmp_path) and path.suffix == ".csv"
    assert len({str(path).lower() for path in staging_paths.values()}) == len(paths)
    assert staging_paths[long_path] == tmp_path / "downloads" / long_path


def test_live_ingest_reads_folders_with_file_extensions(spark, tmp_path):
    site = FakeSite(
        {"/pub/d.zip/x.csv": b"n\nONE\n", "/pub/d.zip_/x.csv": b"n\nTWO\n"},
        tmp_path / "requests.log",
    )
    catalog_df = sources_from_urls(
        spark, [f"{WEB}/pub/", f"{WEB}/gone.zip"], "d"
    ).withColumn("role", F.lit("data"))
    catalog_df.write.parquet(str(tmp_path / "catalog_sources.parquet"))
    with patch.object(ingestion, "Live", site.remote), patch.object(
        ingestion, "work_folder", return_value=tmp_path
    ):
        report_df = ingestion.live_ingest(spark, str(tmp_path))
    assert_same_rows(
        report_df.select("source_id", "n_read", "n_errors").collect(),
        [(1, 2, 0), (2, 0, 1)],
    )
    assert values(spark.read.csv(str(tmp_path / "merged/d/mescla_X"), header=True)) == [
        "ONE",
        "TWO",
    ]


def test_resumed_load_retries_failed_downloads_without_duplicating_rows(
    spark, tmp_path
):
    site = FakeSite(
        {"/pub/flaky_A.zip": build_zip(("a.csv", "n\n1\n")), "/pub/b_A.csv": b"n\n2\n"},
        tmp_path / "requests.log",
    )
    sources_df = sources_from_urls(spark, f"{WEB}/pub/")
    options = {"remote": site.remote(attempts=1), "name": "run"}
    assert Ingest(sources_df, tmp_path / "s", **options).entries.isEmpty()

    load = ingest_and_merge(sources_df, tmp_path / "s", tmp_path / "o", **options)
    assert (
        values(load.table(["n"])) == ["1", "2"]
        and load.outcomes.filter("status != 'read'").isEmpty()
    )
    assert sorted(site.requests()) == [
        "GET /pub/",
        "GET /pub/b_A.csv",
        *["GET /pub/flaky_A.zip"] * 2,
    ]


def test_interrupted_load_resumes_without_repeating_successful_requests(
    spark, site, tmp_path
):
    sources_df, saved_batch_paths = (
        sources_from_urls(spark, [f"{WEB}/pub/", f"{WEB}/book.xlsx#top"]),
        [],
    )

    def run():
        return ingest_and_merge(
            sources_df,
            tmp_path / "s",
            tmp_path / "o",
            remote=site.remote(),
            name="run",
            files_per_wave=2,
        )

    def interrupt_before_second_save(df, path):
        if saved_batch_paths:
            df.collect()
            raise KeyboardInterrupt
        saved_batch_paths.append(path)
        return save_table(df, path)

    with patch(
        "afluente.operators.fetch.save_table", interrupt_before_second_save
    ), pytest.raises(KeyboardInterrupt):
        run()
    assert values(run().table(["n"])) == ["1", "2", "3", "6"]
    requests = site.requests()
    successful_requests = [
        request
        for request in requests
        if "cut" not in request and "flaky" not in request
    ]
    assert len(successful_requests) == len(set(successful_requests))
    assert sorted(path.name for path in (tmp_path / "s/run/2/downloads").iterdir()) == [
        "book.csv",
        "book.xlsx",
    ]

    assert values(run().table(["n"])) == ["1", "2", "3", "6"]
    assert site.requests() == requests


def test_load_raises_when_no_files_are_read(spark, site, tmp_path):
    with pytest.raises(NothingRead):
        ingest_and_merge(
            sources_from_urls(spark, f"{WEB}/gone.zip"),
            tmp_path / "s",
            tmp_path / "o",
            remote=site.remote(),
        )


def test_refresh_replaces_only_changed_files(spark, site, tmp_path):
    unchanged_url = f"{WEB}/book.xlsx"
    changed_url = f"{FTP}/pub/2024/S%C3%A3o%20Paulo/x_DET.zip"
    failing_url = f"{WEB}/pub/cut_DET.csv"
    last_staged_times = {
        unchanged_url: datetime(2025, 1, 1, 12),
        changed_url: datetime(2025, 1, 1, 11),
        failing_url: datetime(2024, 1, 1),
        "withdrawn": None,
    }
    staged_df = spark.createDataFrame(
        [("", *pair) for pair in last_staged_times.items()],
        "dataset string, url string, last_staged timestamp_ntz",
    )
    store = KeyedTable(spark, tmp_path / "store", STORE_KEY)
    lineage_exprs = ["url AS origem_url", "'' AS arquivo_origem", "'' AS grupo_mescla"]
    store.replace(
        staged_df.selectExpr(
            "dataset", *lineage_exprs, "array('n') AS names", "array('old') AS cells"
        )
    )
    sources_df = sources_from_urls(spark, [unchanged_url, changed_url, failing_url])

    for expected_outcome in ("refreshed", "skipped"):
        staged_df = Refresh(
            sources_df, staged_df, tmp_path / "staging", remote=site.remote()
        ).apply_to(store)
        outcomes = {row.url: row.outcome for row in staged_df.collect()}
        assert outcomes == {
            unchanged_url: "skipped",
            changed_url: expected_outcome,
            failing_url: "failed",
            "withdrawn": "skipped",
        }
        assert values(store.read().selectExpr("cells[0] AS n")) == [
            "1",
            "old",
            "old",
            "old",
        ]
    assert "GET /book.xlsx" not in site.requests()
    assert len(list(tmp_path.glob("staging/*/2/downloads/x_DET.zip"))) == 1


@pytest.mark.parametrize(
    ("href", "target"),
    [
        ("g:h", "g:h"),
        ("./g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        ("../..", "http://a/"),
        ("../../../../g", "http://a/g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("g//h?", "http://a/b/c/g//h?"),
        ("http://a/b/c/../../private/", "http://a/private/"),
    ],
)
def test_resolves_links_per_rfc_3986(href, target):
    assert resolve("http://a/b/c/d;p?q", href) == target

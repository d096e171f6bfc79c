"""Tests for storage, session setup and the CLI."""

from __future__ import annotations

from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException

from afluente import storage
from afluente.cli import main
from afluente.operators.merge import with_merge_groups
from afluente.session import get_shared_folder, work_folder
from afluente.sinks.export import read_csv, write_csv
from afluente.stages import materialize, save_table, load_or_build_stage
from tests.odd_rows import BASE_URL


def test_create_file_is_atomic(tmp_path):
    path = f"file:{tmp_path}/a b%20/x.csv.gz"
    with storage.create_file(path) as stream:
        stream.write(b"first")
        assert not storage.is_file(path)
    with pytest.raises(ConnectionError), storage.create_file(path) as stream:
        stream.write(b"half of the sec")
        raise ConnectionError
    assert [
        (file.name, file.read_bytes()) for file in (tmp_path / "a b%20").iterdir()
    ] == [("x.csv.gz", b"first")]


def test_small_files_are_packed_together_and_read_back_individually(tmp_path):
    contents = [b"first", b"", b"x" * (storage.BUFFER_BYTES + 1), b"last", b""]
    with storage.create_pack(str(tmp_path)) as add_to_pack:
        paths = [add_to_pack(content, "csv") for content in contents]
    assert [storage.open_file(path).read() for path in paths] == contents
    assert list(map(storage.file_size, paths)) == list(map(len, contents))
    assert len(list(tmp_path.iterdir())) == 2 and all(
        path.endswith(".csv") for path in paths
    )


def test_paths_without_scheme_resolve_to_default_file_system():
    with patch.object(
        storage, "_working_folder", return_value="hdfs://nn:8020/user/me"
    ):
        qualified_paths = [
            storage.qualify(path)
            for path in ("/data/", "staging", "file:/mnt/x", "s3a://bucket/x/")
        ]
    assert qualified_paths == [
        "hdfs://nn:8020/data",
        "hdfs://nn:8020/user/me/staging",
        "file:/mnt/x",
        "s3a://bucket/x",
    ]


@pytest.mark.parametrize("name", ["gone.csv", "nul\0.csv", "long" * 100])
def test_file_size_is_none_for_missing_or_invalid_path(tmp_path, name):
    assert storage.file_size(f"{tmp_path}/{name}") is None


def test_save_table_does_not_overwrite_existing_data(spark, tmp_path):
    (tmp_path / "precious.txt").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        save_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_stage_rebuild_and_export_back_up_existing_files(spark, tmp_path):
    for name in ("stage", "export"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "older.csv").write_text("id\n7\n")
    write_csv(spark.range(1), str(tmp_path / "export"))
    assert read_csv(spark, str(tmp_path / "export"), ["id"]).collect() == [("0",)]
    assert load_or_build_stage(
        spark, str(tmp_path / "stage"), lambda: spark.range(1)
    ).collect() == [(0,)]
    assert len(list(tmp_path.glob("_replaced_*/older.csv"))) == 2


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    assert work_folder(spark, "job") != work_folder(spark, "job")


def test_shared_folder_does_not_fall_back_to_local_path_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="all executors can reach"):
        get_shared_folder(cluster_session)


def test_cli_stages_and_then_merges(spark, data_dir, tmp_path, capsys):
    main(
        [
            "load",
            f"{BASE_URL}pack_DET.zip",
            "--snapshot",
            data_dir,
            "--staging",
            str(tmp_path),
            "--name",
            "run",
        ]
    )
    manifest_path = tmp_path / "run/1/manifesto_arquivos.csv"
    assert str(manifest_path) in capsys.readouterr().out
    main(["merge", str(manifest_path), "--output", str(tmp_path / "out")])
    assert str(tmp_path / "out/mescla_DET") in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        main(["merge", str(tmp_path / "none.csv")])


def test_materialize_coalesces_only_small_tables_to_one_partition(spark):
    for width, n_partitions in ((10, 1), (100_000, 4)):
        df = spark.range(0, 200, 1, 4).selectExpr(
            f"array(repeat(string(id), {width})) AS cells"
        )
        assert materialize(df).rdd.getNumPartitions() == n_partitions


def test_accent_folding_does_not_block_predicate_pushdown(spark, data_dir):
    grouped_df = with_merge_groups(
        spark.read.parquet(f"{data_dir}/manifest_rows.parquet")
    ).filter("dataset = 'rede'")
    assert (
        "EqualTo(dataset,rede)"
        in grouped_df._jdf.queryExecution().executedPlan().toString()
    )

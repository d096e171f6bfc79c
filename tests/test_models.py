"""Tests for statistical and approximate jobs, mostly on synthetic data with a known ground truth."""

from __future__ import annotations

import os
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from afluente.indicators.cost_model import fit_cost_model, predict_stay_costs
from afluente.indicators.peer_groups import find_peer_groups
from afluente.quality.profile import estimate_distinct, sketch_columns
from afluente.quality.renames import match_renamed_columns
from afluente.queries import read_validation_sql
from afluente.queries.indicators import stay_cost_model
from tests.compare import assert_same_rows, run_sql

NOISE_EXPR = "(pmod(hash(stay_id, 'noise'), 1000) / 500 - 1)"


@pytest.fixture(scope="module")
def stays(spark):
    return spark.range(2_500).selectExpr(
        "id AS stay_id",
        "nullif(pmod(hash(id, 1), 12) - 1, 5) AS days",
        "string(pmod(hash(id, 2), 4)) AS age_band",
        "string(NULL) AS sex",
        "pmod(hash(id, 3), 2) = 0 AS urgent",
        "string(pmod(hash(id, 4), 30)) AS diagnosis",
        "'ZZ' AS state",
        "date_add(DATE '2023-01-01', pmod(hash(id, 5), 700)) AS admitted_on",
        "1 AS published_at",
    )


def test_cost_model_beats_baseline_without_leaking_held_out_costs(
    spark, stays, tmp_path
):
    items_df = stays.selectExpr(
        "stay_id",
        f"exp(log1p(greatest(days, 0)) + int(diagnosis) / 10 + {NOISE_EXPR}) AS amount",
    )
    predictions = (
        predict_stay_costs(stays, items_df, str(tmp_path / "a"))
        .select("stay_id", "predicted")
        .collect()
    )
    metrics = spark.read.parquet(str(tmp_path / "a/errors")).first()
    assert (
        metrics.n_held_out == 500 and metrics.model_rmse < 0.65 * metrics.baseline_rmse
    )

    perturbed_df = items_df.withColumn(
        "amount", F.expr("IF(stay_id % 5 = 0, 1e6, amount)")
    )
    assert_same_rows(
        predict_stay_costs(stays, perturbed_df, str(tmp_path / "b"))
        .select("stay_id", "predicted")
        .collect(),
        predictions,
    )
    saved_model = PipelineModel.load(str(tmp_path / "a/model"))
    assert_same_rows(
        saved_model.transform(stays).select("stay_id", "predicted").collect(),
        predictions,
    )


def test_cost_model_job_beats_linear_fit_on_held_out_sample_stays(spark):
    # The smallest sample has so few stays that noise would dominate the comparison.
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = f"""SELECT stay_id % 5 = 0, ln(amount), ln(1 + greatest(days, 0))
        FROM ({read_validation_sql("stay_facts")}) WHERE amount > 0 ORDER BY stay_id"""
    held_out, log_cost, log_days = map(
        np.array, zip(*run_sql(sql, sample_dir)[1], strict=True)
    )
    predicted = np.array(
        [row.predicted for row in sorted(stay_cost_model(spark, sample_dir).collect())]
    )
    linear_fit = np.polyval(
        np.polyfit(log_days[~held_out], log_cost[~held_out], 1), log_days
    )
    assert np.linalg.norm((predicted - log_cost)[held_out]) < np.linalg.norm(
        (linear_fit - log_cost)[held_out]
    )


def test_cost_model_learns_rarest_category_of_high_cardinality_feature(stays):
    replicated_df = stays.selectExpr(
        "* EXCEPT (diagnosis)", "explode(sequence(0, 19)) AS copy"
    )
    features_df = replicated_df.selectExpr(
        "*", "IF(stay_id = 0, 'rarest', string(stay_id % 1200)) AS diagnosis"
    )
    train_df = features_df.selectExpr(
        "*", "IF(stay_id = 0, 10D, stay_id % 2) AS log_cost"
    )
    model, _ = fit_cost_model(train_df)
    assert model.transform(train_df.filter("stay_id = 0")).first().predicted > 5


def test_cost_model_falls_back_to_baseline_without_signal_or_data(stays):
    for train_df in (
        stays.selectExpr("*", f"{NOISE_EXPR} AS log_cost"),
        stays.limit(0).selectExpr("*", "1D AS log_cost"),
    ):
        model, baseline = fit_cost_model(train_df)
        assert model is baseline
        assert model.transform(stays).filter("abs(predicted) < 1").count() == 2_500


@pytest.mark.parametrize(
    ("sizes", "groups"),
    [
        ([], []),
        ([5, 5], [0, 0]),
        ([90, 5, 5], [1, 0, 0]),
        ([10, 11, 1_000, 1_100, 10**5, 10**7, 10**7], [0, 0, 1, 1, 2, 3, 3]),
    ],
)
def test_peer_groups_with_few_points_and_a_constant_feature(
    spark, tmp_path, sizes, groups
):
    rows = [
        (n, date(2023, 1, 1), size, 0, datetime(2023, 2, 1))
        for n, size in enumerate(sizes)
    ]
    months_df = spark.createDataFrame(
        rows,
        "operator_id long, ref_month date, beneficiaries int, complaints int, published_at timestamp",
    )
    assert [
        row.peer_group
        for row in sorted(
            find_peer_groups(months_df, str(tmp_path / "centres")).collect()
        )
    ] == groups
    assert spark.read.parquet(str(tmp_path / "centres")).count() == len(set(groups))


def create_files_df(spark, *csv_texts):
    rows = [
        ("d", "G", n, f"{n}.csv", text.encode()) for n, text in enumerate(csv_texts)
    ]
    return spark.createDataFrame(
        rows,
        "dataset string, merge_slug string, line_id long, path string, content binary",
    )


def test_renamed_columns_are_distinguished_from_dropped_and_added_columns(spark):
    rng = random.Random(7)

    def build_csv(header, generate_last_value):
        def build_row():
            name = rng.choice(["Alfa Ltda", "Beta SA", "Gama Vida"])
            state = rng.choice(["AA", "BB", "CC", "DD"])
            return f"{rng.randrange(10**6)};{name};{rng.randint(10, 28)}/01/2023;{state};{generate_last_value()}\n"

        return f"{header}\n" + "".join(build_row() for _ in range(80))

    old_csv = build_csv(
        "id;Razão Social;dt_inicio;uf;dt_baixa",
        lambda: f"2020-01-{rng.randint(10, 28)}",
    )
    new_csv = build_csv(
        "id;razao_social;data_inicio;sigla_estado;vl_baixa",
        lambda: f"{rng.random():.2f}",
    )
    matches = (
        match_renamed_columns(create_files_df(spark, old_csv, new_csv, old_csv))
        .select("old_name", "new_name")
        .collect()
    )
    assert_same_rows(
        matches,
        [
            ("razão social", "razao_social"),
            ("dt_inicio", "data_inicio"),
            ("uf", "sigla_estado"),
        ],
    )


def test_sketches_from_separate_runs_are_mergeable(spark):
    first_df, second_df = (
        sketch_columns(create_files_df(spark, "n\n" + "\n".join(map(str, values))))
        for values in (range(60_000), range(30_000, 90_000))
    )
    (column_stats,) = estimate_distinct(first_df.union(second_df)).collect()
    assert (
        column_stats.n_values == 120_000
        and column_stats.approx_distinct == pytest.approx(90_000, rel=0.05)
    )
    assert len(first_df.first().sketch) < 20_000

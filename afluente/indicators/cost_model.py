"""Regression model for the expected cost of a hospital stay, given its case mix."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.indicators.stays import with_billed_amount
from afluente.stages import run_concurrently, materialize, save_table
from afluente.tasks import ensure_parallelism

CASE_MIX_COLUMNS = (
    "days",
    "age_band",
    "sex",
    "urgent",
    "diagnosis",
    "state",
    "admitted_on",
)

_LOG_DAYS_EXPR = "log1p(greatest(nvl(days, 0), 0))"
_FEATURES_SQL = f"""
    SELECT *, {_LOG_DAYS_EXPR} AS log_days, array(
        concat('days=', nvl(string(IF(days < 0, -1, floor(3 * log1p(days)))), '')),
        concat('age=', nvl(trim(age_band), '')),
        concat('sex=', nvl(upper(trim(sex)), '')),
        concat('urgent=', nvl(string(urgent), '')),
        concat('diagnosis=', nvl(trim(diagnosis), '')),
        concat('state=', nvl(trim(state), '')),
        concat('quarter=', nvl(concat(year(admitted_on), '-', quarter(admitted_on)), ''))
    ) AS traits FROM __THIS__"""
# Up to this many categorical features, the normal equations solve the regression in one pass. Above it,
# the features are hashed and the same regression is solved iteratively with L-BFGS.
_MAX_CATEGORICAL_FEATURES = 1_000
_SLOTS_PER_TRAIT, _MAX_SLOTS = 64, 1 << 22
# Regularization strength: each coefficient is shrunk as if this many extra stays had shown no effect.
_PRIOR_STAY_COUNT = 12


def fit_cost_model(training: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """Fit ``log_cost`` on the case mix and return ``(model, baseline)``. Both add a ``predicted`` column.

    The baseline is a linear regression on log length of stay. The model is a ridge regression that adds
    a coefficient for each categorical feature, regardless of cardinality. If these features explain no more
    than chance would (by Mallows' Cp), the baseline is returned as the model.
    """
    featurizer = SQLTransformer(statement=_FEATURES_SQL)
    feature_counts = (
        featurizer.transform(training)
        .selectExpr("explode(traits) AS trait")
        .groupBy("trait")
        .count()
    )
    feature_stats = feature_counts.selectExpr(
        "count(*)", f"sum(count / (count + {_PRIOR_STAY_COUNT}))"
    )
    baseline_fit, (n_features, effective_dof) = run_concurrently(
        training.sparkSession, _fit_linear_baseline(training).first, feature_stats.first
    )

    formula = (
        f"{baseline_fit.intercept!r}D + {baseline_fit.slope!r}D * {_LOG_DAYS_EXPR}"
    )
    baseline = PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {formula} AS predicted FROM __THIS__")]
    )
    if baseline_fit.n <= _PRIOR_STAY_COUNT or baseline_fit.error <= 1e-12:
        return baseline, baseline

    ridge = LinearRegression(
        labelCol="log_cost", predictionCol="predicted", standardization=False
    )
    if n_features <= _MAX_CATEGORICAL_FEATURES:
        vocabulary = sorted(row.trait for row in feature_counts.collect())
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "traits", "present"
        )
        solver = "normal"
    else:
        n_buckets = min(_SLOTS_PER_TRAIT * n_features, _MAX_SLOTS)
        vectorizer = HashingTF(
            inputCol="traits", outputCol="present", numFeatures=n_buckets
        )
        solver = "l-bfgs"
    assembler = VectorAssembler(inputCols=["log_days", "present"], outputCol="features")
    feature_stages: list[Transformer] = [featurizer, vectorizer, assembler]
    ridge_model = (
        ridge.setSolver(solver)
        .setRegParam(_PRIOR_STAY_COUNT / baseline_fit.n)
        .fit(PipelineModel(feature_stages).transform(training))
    )

    expected_error = (
        ridge_model.summary.meanSquaredError
        + 2 * baseline_fit.error * effective_dof / baseline_fit.n
    )
    return (
        PipelineModel([*feature_stages, ridge_model])
        if expected_error < baseline_fit.error
        else baseline
    ), baseline


def predict_stay_costs(stays: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the billed stays and predict ``log_cost`` for all of them.

    Stays whose ID is divisible by five are ``held_out``. The model is saved to ``<folder>/model`` for
    ``PipelineModel.load``, and the holdout RMSE of the model and the baseline to ``<folder>/errors``.
    """
    billed_stays = with_billed_amount(stays, items).filter("amount > 0")
    label_exprs = "stay_id % 5 = 0 AS held_out", "ln(amount) AS log_cost"
    labeled = ensure_parallelism(
        materialize(
            billed_stays.selectExpr("stay_id", *CASE_MIX_COLUMNS, *label_exprs)
        ),
        "stay_id",
    )
    model, baseline = fit_cost_model(labeled.filter("NOT held_out"))
    predictions = model.transform(
        baseline.transform(labeled).withColumnRenamed("predicted", "by_baseline")
    )
    metrics = predictions.filter("held_out").agg(
        F.expr("count(*) AS n_held_out"),
        F.expr("sqrt(avg(pow(predicted - log_cost, 2))) AS model_rmse"),
        F.expr("sqrt(avg(pow(by_baseline - log_cost, 2))) AS baseline_rmse"),
    )
    run_concurrently(
        labeled.sparkSession,
        lambda: model.save(f"{folder}/model"),
        lambda: save_table(metrics, f"{folder}/errors"),
    )
    return predictions.select("stay_id", "held_out", "log_cost", "predicted")


def _fit_linear_baseline(training: DataFrame) -> DataFrame:
    """Fit least squares on log length of stay; return ``n``, ``slope``, ``intercept`` and the MSE as ``error``."""
    return training.selectExpr("log_cost AS y", f"{_LOG_DAYS_EXPR} AS x").selectExpr(
        "count(*) AS n",
        "IF(min(x) < max(x), regr_slope(y, x), 0D) AS slope",
        "nvl(avg(y) - slope * avg(x), 0D) AS intercept",
        "var_pop(y) - slope * covar_pop(x, y) AS error",
    )

"""Look at physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_executed_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(table: DataFrame) -> bool:
    return bool(re.search("EvalPython|MapInArrow|InPandas", get_executed_plan(table)))

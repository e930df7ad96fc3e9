"""Helpers for inspecting a DataFrame's physical plan."""

import re

from pyspark.sql import DataFrame


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the keys of each hash-partitioned shuffle, in reverse execution order."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\), ", _get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas", _get_executed_plan(df)))


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

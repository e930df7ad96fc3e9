"""Anomaly detection for daily load volumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywork.functions.columns import first_matching_label
from quaywork.functions.dates import load_date


def flag_load_volumes(
    history: DataFrame, *, low: float = 0.7, high: float = 1.3
) -> DataFrame:
    """Regress daily row counts on weekday and trend, and flag loads that deviate from the fit.

    The least-squares fit with one intercept per weekday and a common slope has a closed form:
    regress the counts on the dates after subtracting the weekday means from both. The window
    functions run over just one row per load date.
    """
    daily_counts = history.groupBy("load_dt").agg(F.count("*").alias("row_count"))
    day = F.unix_date(load_date())
    row_count = F.col("row_count")
    weekday_window = Window.partitionBy(F.weekday(load_date()))
    centred = daily_counts.withColumns(
        {
            "level": F.avg(row_count).over(weekday_window),
            "offset": day - F.avg(day).over(weekday_window),
        }
    )

    offset = F.col("offset")
    global_window = Window.partitionBy()
    slope = F.try_divide(
        F.sum(offset * (row_count - F.col("level"))).over(global_window),
        F.sum(offset**2).over(global_window),
    )
    fitted = centred.withColumn(
        "expected_rows", F.col("level") + F.zeroifnull(slope) * offset
    )

    expected = F.col("expected_rows")
    status = first_matching_label(
        {"high": row_count > high * expected, "low": row_count < low * expected},
        "normal",
    )
    return fitted.select(
        "load_dt", "row_count", "expected_rows", status.alias("verdict")
    )

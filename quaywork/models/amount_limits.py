"""Per-category amount limits, derived by iterative sigma clipping of outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywork.functions.numbers import finite_or_null
from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace

_SIGMAS = 3.0
# Keeps floating-point noise from removing values when all of a category's amounts are equal.
_TOLERANCE = 1e-9


def derive_amount_limits(history: DataFrame) -> DataFrame:
    """Derive amount limits for each category that are robust to unit errors in the history.

    Positive amounts whose logarithm is more than three standard deviations from the mean are
    removed iteratively until convergence. The limits come from the final iteration.

    Amounts are pre-aggregated to counts per distinct value, with one Spark job per iteration. A
    category's remaining amounts always form a range, so its state is a single small row.
    """
    scratch = ScratchSpace(history.sparkSession)
    counts = (
        history.filter(finite_or_null("amount") > 0)
        .groupBy("category", "amount")
        .count()
    )
    # Wrap the category in a struct to make the join key null-safe.
    points = counts.select(
        F.struct("category").alias("key"),
        F.log("amount").alias("x"),
        F.col("count").alias("n"),
    )
    points = scratch.write(points)

    state = scratch.store(_initial_state(points))
    while not state.rows.filter(~F.col("settled")).isEmpty():
        refitted = _refit(lookup_join(points, state, ["key"]))
        state = scratch.store(
            state.rows.filter("settled").unionByName(refitted).hint("rebalance")
        )

    margin = _SIGMAS * F.col("spread")
    return state.rows.select(
        "key.category",
        F.col("kept").alias("kept_rows"),
        (F.col("total") - F.col("kept")).alias("removed_rows"),
        "rounds",
        F.exp(F.col("mean") - margin).alias("lower_limit"),
        F.exp(F.col("mean") + margin).alias("upper_limit"),
    )


def _initial_state(points: DataFrame) -> DataFrame:
    initial_values = {
        "low": F.lit(float("-inf")),
        "high": F.lit(float("inf")),
        "total": F.lit(None).cast("long"),
        "kept": F.lit(None).cast("long"),
        "rounds": F.lit(0),
        "spread": F.lit(0.0),
        "settled": F.lit(False),
    }
    return (
        points.groupBy("key").agg(F.min("x").alias("mean")).withColumns(initial_values)
    )


def _refit(points: DataFrame) -> DataFrame:
    """Compute each unconverged category's next state from points joined to its current state."""
    inliers = points.filter(
        ~F.col("settled") & F.col("x").between(F.col("low"), F.col("high"))
    )
    # Center on the previous mean to keep the sum of squares small and numerically stable.
    offset, n = F.col("x") - F.col("mean"), F.col("n")
    moments = inliers.groupBy(
        "key", "low", "high", "total", "kept", "rounds", "mean"
    ).agg(
        F.sum(n).alias("rows"),
        (F.sum(n * offset) / F.sum(n)).alias("shift"),
        (F.sum(n * offset * offset) / F.sum(n)).alias("square"),
    )
    mean = F.col("mean") + F.col("shift")
    stddev = F.sqrt(F.greatest(F.col("square") - F.col("shift") ** 2, F.lit(0.0)))
    margin = _SIGMAS * stddev + _TOLERANCE
    return moments.select(
        "key",
        mean.alias("mean"),
        stddev.alias("spread"),
        F.greatest("low", mean - margin).alias("low"),
        F.least("high", mean + margin).alias("high"),
        F.coalesce("total", "rows").alias("total"),
        F.col("rows").alias("kept"),
        (F.col("rounds") + F.when(F.col("rows") < F.col("kept"), 1).otherwise(0)).alias(
            "rounds"
        ),
        F.col("rows").eqNullSafe(F.col("kept")).alias("settled"),
    )

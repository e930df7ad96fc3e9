"""As-of (point-in-time) join of facts to the state in effect on their date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywork.operators.lookup import lookup_join
from quaywork.storage.scratch import ScratchSpace


def as_of_join(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_date_col: str,
    state_date_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join each fact to its key's latest state on or before its date, or nulls if there is none.

    ``states`` must have one row per key and date. Facts are first reduced to distinct (key, date)
    pairs, so the window sorts at most two rows per key and calendar day, regardless of how many
    facts the key has.
    """
    state = F.struct(*(name for name in states.columns if name != key)).alias("state")
    fact_keys = (
        facts.select(key, fact_date_col)
        .dropna()
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    state_changes = states.select(
        key, F.col(state_date_col).alias(fact_date_col), state
    )
    timeline = state_changes.unionByName(fact_keys, allowMissingColumns=True)

    running_window = (
        Window.partitionBy(key)
        .orderBy(fact_date_col, F.asc_nulls_first("asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_states = (
        timeline.withColumn(
            "state", F.last("state", ignorenulls=True).over(running_window)
        )
        .filter(F.col("asked") & F.col("state").isNotNull())
        .select(key, fact_date_col, "state.*")
    )
    return lookup_join(facts, scratch.store(effective_states), [key, fact_date_col])

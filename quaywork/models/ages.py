"""Age imputation for customers whose age is missing or out of range."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import overwrite_table
from quaywork.functions.text import normalize_text, null_if_empty
from quaywork.operators.lookup import lookup_join
from quaywork.operators.picking import deduplicate_by_key
from quaywork.storage.scratch import ScratchSpace

YOUNGEST, OLDEST = 16, 110

_DEFAULT_AGE = 45.0
# Smoothing prior: shrink each trait's effect as if this many average-age customers also had it.
_PRIOR_CUSTOMERS = 2.0
# At this total weight, a customer's purchases count half as much as a very long history would.
_PRIOR_PURCHASES = 4.0
_FEATURES = [
    "profession",
    "purchases",
    "purchases_alone",
    "profession_beside_purchases",
]


def plausible_age() -> Column:
    """Return ``custage`` if it is within the valid age range, otherwise null."""
    return F.when(F.col("custage").between(YOUNGEST, OLDEST), F.col("custage"))


def impute_ages(
    customers: DataFrame, history: DataFrame, table: str, *, hold_out_every: int = 5
) -> None:
    """Estimate all customer ages from profession and purchases, and impute missing or invalid ones.

    Professions and purchase categories get a leave-one-out target encoding (the mean age of the
    *other* training customers who share them), which feeds a linear regression. Customers whose id
    is divisible by ``hold_out_every`` are ``held_out``: their ages are excluded from training, so
    the output table can be used to evaluate the estimates. It is partitioned by ``filled_age``.
    """
    labelled = deduplicate_by_key(customers, "id").withColumns(
        {"known_age": plausible_age(), "held_out": F.col("id") % hold_out_every == 0}
    )
    target = F.when(~F.col("held_out"), F.col("known_age").cast("double"))
    with ScratchSpace(customers.sparkSession) as scratch:
        dataset = scratch.store(labelled.withColumn("target", target)).rows
        mean, stddev = dataset.agg(F.avg("target"), F.stddev_pop("target")).first()
        if stddev:
            features = _trait_scores(dataset, history, mean, scratch)
            predictions = _predict_with_ridge(
                scratch.store(dataset.join(features, "id")).rows
            )
        else:
            predictions = dataset.withColumn("prediction", F.lit(mean or _DEFAULT_AGE))

        estimate = F.least(F.greatest("prediction", F.lit(YOUNGEST)), F.lit(OLDEST))
        imputed_age = F.coalesce("known_age", F.floor(estimate + 0.5).cast("smallint"))
        result = predictions.select(
            *labelled.columns,
            estimate.alias("estimated_age"),
            imputed_age.alias("filled_age")
        )
        overwrite_table(result, table, ["filled_age"])


def _build_weighted_traits(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per customer and ``trait``, with the trait's ``weight`` for that customer."""

    def make_trait(is_purchase: bool, value: Column) -> Column:
        return F.struct(F.lit(is_purchase).alias("is_purchase"), value.alias("value"))

    profession = null_if_empty(normalize_text(F.col("custprofession")))
    professions = customers.select(
        "id", "target", make_trait(False, profession), F.lit(1.0)
    )
    purchase_counts = history.groupBy(F.col("custno").alias("id"), "category").count()
    purchases = purchase_counts.join(customers.select("id", "target"), "id").select(
        "id", "target", make_trait(True, F.col("category")), F.log2(F.col("count") + 1)
    )
    return professions.union(purchases).toDF("id", "target", "trait", "weight")


def _trait_scores(
    customers: DataFrame, history: DataFrame, mean_age: float, scratch: ScratchSpace
) -> DataFrame:
    """Compute each customer's target-encoded features, as offsets from the mean age."""
    traits = scratch.store(_build_weighted_traits(customers, history)).rows
    row_weight = F.when(F.isnotnull("target"), F.col("weight")).otherwise(0.0)
    row_residual = F.zeroifnull(F.col("weight") * (F.col("target") - mean_age))
    totals = traits.groupBy("trait").agg(
        F.sum(row_weight).alias("all_weight"), F.sum(row_residual).alias("all_years")
    )
    score = (F.col("all_years") - row_residual) / (
        F.col("all_weight") - row_weight + _PRIOR_CUSTOMERS
    )

    is_purchase = F.col("trait.is_purchase")
    purchase_weight = F.zeroifnull(F.sum(F.when(is_purchase, F.col("weight"))))
    smoothed_weight = purchase_weight + _PRIOR_PURCHASES
    purchase_score = (
        F.zeroifnull(F.sum(F.when(is_purchase, F.col("weight") * score)))
        / smoothed_weight
    )
    profession_score = F.max(F.when(~is_purchase & F.isnotnull("trait.value"), score))
    features = [
        F.zeroifnull(profession_score),
        purchase_score,
        F.when(profession_score.isNull(), purchase_score).otherwise(0.0),
        F.zeroifnull(profession_score) * purchase_weight / smoothed_weight,
    ]
    joined = lookup_join(traits, scratch.store(totals), ["trait"])
    return joined.groupBy("id").agg(*features).toDF("id", *_FEATURES)


def _predict_with_ridge(customers: DataFrame) -> DataFrame:
    """Fit a ridge regression in a single pass over the data and add its ``prediction`` column."""
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        customers
    )
    regression = LinearRegression(labelCol="target", solver="normal", regParam=0.05)
    return regression.fit(assembled.filter(F.isnotnull("target"))).transform(assembled)

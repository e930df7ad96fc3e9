"""Predict the probability of cash payment for transactions with a missing payment method."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.functions.numbers import finite_or_null
from quaywork.functions.text import normalize_text
from quaywork.operators.lookup import lookup_join
from quaywork.session import create_small_df
from quaywork.storage.scratch import ScratchSpace

PAYMENT_METHODS = ("cash", "credit")

# Knots of the linear spline on log amount. The effect is constant beyond the last knot.
_SPLINE_KNOTS = (0, 3, 6, 10)
_NUM_HASHED_FEATURES = 2**13
_MIN_PROBABILITY = 1e-4
_FEATURE_COUNTS_SCHEMA = (
    "magnitude double, category string, state string, is_cash double, count bigint"
)


def payment_label() -> Column:
    """Return a ``label`` column: trimmed, lowercased ``spendby`` if cash or credit, else null."""
    label = normalize_text(F.col("spendby"))
    return F.when(label.isin(*PAYMENT_METHODS), label).alias("label")


def train_cash_model(transactions: DataFrame, model_path: str) -> None:
    """Fit a logistic regression of cash payment on amount, category and state.

    The model is saved to ``model_path``, which must not exist, so a model in use is never
    overwritten. Labelled rows are pre-aggregated by amount bin, category and state, so the solver
    iterates over the weighted aggregates and the history is scanned only once.
    """
    spark = transactions.sparkSession
    is_cash = (payment_label() == "cash").cast("double").alias("is_cash")
    feature_counts = transactions.groupBy(
        _log_amount(), "category", "state", is_cash
    ).count()
    # One pseudo-observation per class keeps the fit defined when either or both classes are absent.
    prior = create_small_df(
        spark,
        [(None, None, None, label, 1) for label in (0.0, 1.0)],
        _FEATURE_COUNTS_SCHEMA,
    )
    with ScratchSpace(spark) as scratch:
        train_df = scratch.store(
            feature_counts.dropna(subset="is_cash").union(prior).hint("rebalance")
        ).rows
        features = _feature_columns()
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            labelCol="is_cash",
            weightCol="count",
            regParam=1 / train_df.agg(F.sum("count")).first()[0],
            standardization=False,
            tol=1e-4,
        )
        model = Pipeline(stages=[hasher, regression]).fit(
            train_df.withColumns(features)
        )
        model.save(model_path)


def score_cash(transactions: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_cash``, strictly between 0 and 1, from a saved model. Features may be null or unseen.

    Each distinct feature combination is scored once, then joined back to the transactions.
    """
    keyed = transactions.withColumn(
        "cell", F.struct(_log_amount(), "category", "state")
    )
    combinations = transactions.select(_log_amount(), "category", "state").distinct()
    features_df = combinations.withColumn(
        "cell", F.struct(*combinations.columns)
    ).withColumns(_feature_columns())

    p_cash = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(p_cash, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    model = PipelineModel.load(model_path)
    predictions = model.transform(features_df).select("cell", clipped.alias("p_cash"))
    score_lookup = ScratchSpace(transactions.sparkSession).store(predictions)
    return lookup_join(keyed, score_lookup, ["cell"]).drop("cell")


def _log_amount() -> Column:
    """Return the log amount, binned to one decimal. Refunds are treated as sales of equal size."""
    amount = F.abs(finite_or_null("amount"))
    magnitude = F.least(F.floor(F.log1p(amount) * 10) / 10, F.lit(_SPLINE_KNOTS[-1]))
    return F.when(amount > 0, magnitude).alias("magnitude")


def _feature_columns() -> dict[str, Column]:
    spline_terms = {
        f"magnitude_above_{knot}": F.greatest(F.col("magnitude") - knot, F.lit(0.0))
        for knot in _SPLINE_KNOTS[:-1]
    }
    return {
        **spline_terms,
        "no_amount": F.isnull("magnitude").cast("double"),
        "category": F.col("category"),
        "state": F.col("state"),
    }

"""A word unigram model with additive smoothing, used as the baseline for other scores."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywork.llm.key_tables import (
    MAX_FREQUENT_KEYS,
    count_keys,
    small_batches,
    sum_values,
)
from quaywork.storage.scratch import ScratchSpace


def score_unigrams(
    docs: DataFrame,
    training: DataFrame,
    smoothing: float = 0.1,
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Score each row of ``docs`` with a unigram model fitted on ``training``.

    Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``score``.

    Text is ASCII-lowercased, split on ASCII whitespace and followed by one end token. A null or
    empty text has only the end token. The score is the sum of the tokens' log10 probabilities,
    with one class for all out-of-vocabulary words. Without training rows every score is zero.
    """
    counts = count_keys(training, _tokens, "string")
    vocab = counts.withColumn("value", F.log10(F.col("count") + smoothing))
    with small_batches(training.sparkSession):
        vocab = ScratchSpace(docs.sparkSession).store(vocab)
    train_tokens = vocab.rows.agg(F.sum("count")).first()[0] or 0

    oov_term = (F.col("n_keys") - F.col("n_valued")) * math.log10(smoothing)
    log_normalizer = F.col("n_keys") * math.log10(
        train_tokens + smoothing * (vocab.count + 1)
    )
    return sum_values(docs, _tokens, vocab, frequent_keys=frequent_keys).select(
        "doc_id",
        "text_hash",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_valued").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("total") + oov_term - log_normalizer).alias("score"),
    )


def _tokens(column: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(column.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))

"""Identify the language of texts with one Kneser-Ney character model per language.

A text is assigned the language with the lowest cross-entropy per character, and is rejected if
that still exceeds the language's threshold. Thresholds are calibrated on all labelled texts, each
scored by models that were not trained on it, and are more lenient for short texts.
"""

import math
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywork.errors import JobError
from quaywork.llm.corpus import (
    Batches,
    broadcast_with_worker_cache,
    slices,
    spread,
    select_texts,
    sanitize_text,
)
from quaywork.llm.kneser_ney import CharacterModel, CharNgrams, cross_entropies
from quaywork.session import create_small_df
from quaywork.storage.scratch import ScratchSpace

UNDETERMINED = "und"

_SLICE_BYTES = 1 << 20
_MAX_LANGUAGES = 1000
_MAX_NGRAMS = 20_000_000
_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 20
_MIN_ALPHABET_SIZE = 27
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """A character model and a row of threshold parameters (``limits``) for each language.

    Each row holds ``mean``, ``a`` and ``b``. A text of n characters is rejected if its
    cross-entropy exceeds ``mean + sqrt(a + b / n)``.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray


def train_languages(
    labelled: DataFrame,
    *,
    order: int = 4,
    sample_chars: int = 5_000_000,
    false_rejections: float = 0.003,
) -> LanguageModels:
    """Train models on the rows that have a ``lang`` and at least one letter in ``text``.

    Each language is fitted on a hash-based sample of whole texts, capped at ``sample_chars``
    characters plus one text, with every fifth text held out. Rejection thresholds are calibrated
    on all texts, sampled or not; training texts are scored by cross-validation. Duplicates count
    once. By Cantelli's inequality, each language's false rejection rate is at most
    ``false_rejections`` for any distribution. A language with fewer than 20 texts blends in the
    pooled variance of all languages; its threshold is finite, but that rate is not guaranteed.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    valid_df = labelled.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        sample = scratch.write(_bounded_sample(valid_df, sample_chars))
        counts = scratch.write(_count_ngrams(spread(sample), order))
        fitted = _fit_models(counts, order, left_out=0)

        train_keys = sample.filter("fold != 0").select("lang", _text_digest())
        held_out = _get_correct_predictions(valid_df, fitted).dropDuplicates(
            train_keys.columns
        )
        held_out = held_out.join(train_keys, train_keys.columns, "left_anti")
        for fold in range(1, _FOLDS):
            fold_models = _fit_models(counts, order, left_out=fold)
            fold_df = sample.filter(F.col("fold") == fold)
            held_out = held_out.unionByName(
                _get_correct_predictions(fold_df, fold_models)
            )
        return _calibrate(fitted, held_out, false_rejections)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy``, ``n_scored`` and ``rejected``.
    The score is the confidence among the trained languages, from 0 to 1. Ties go to the language
    that sorts first. A rejected text still reports its best match. A null text, or one with no
    letters, is rejected as ``und`` with score 0. If no language was trained, all other texts are
    ``und`` too, but not rejected.
    """
    prediction = _predict_language(docs, models, F.col("text")).alias("verdict")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop rejected rows, keeping all columns, and fill a null ``lang`` with the prediction."""
    prediction = _predict_language(docs, models, sanitize_text()).alias("verdict")
    accepted = (
        spread(docs)
        .select(F.struct("*").alias("row"), prediction)
        .filter("NOT verdict.rejected")
    )
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "verdict.lang_pred")
    )
    return accepted.select(labelled_row.alias("row")).select("row.*")


def _bounded_sample(df: DataFrame, sample_chars: int) -> DataFrame:
    """Sample ``lang`` and ``text``, assigning ``fold`` round-robin in hash order per language.

    Each language is first downsampled by hash to about twice ``sample_chars``, since all its
    remaining texts end up in one window partition.
    """
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53)

    fraction = F.greatest(2 * sample_chars / F.sum(F.length("text")), F.min("draw"))
    fractions = df.groupBy("lang").agg(fraction).limit(_MAX_LANGUAGES + 1).collect()
    if len(fractions) > _MAX_LANGUAGES:
        raise JobError(
            f"the column lang holds more than {_MAX_LANGUAGES} different labels"
        )
    fractions = create_small_df(df.sparkSession, fractions, "lang string, share double")
    sampled = df.join(F.broadcast(fractions), "lang").filter("draw <= share").distinct()

    window = Window.partitionBy("lang").orderBy("draw", "text")
    with_folds = sampled.select(
        "lang",
        "text",
        (F.row_number().over(window) % _FOLDS).alias("fold"),
        (F.sum(F.length("text")).over(window) - F.length("text")).alias("chars_before"),
    )
    return with_folds.filter(F.col("chars_before") < sample_chars).drop("chars_before")


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Return ``lang``, ``gram`` (UTF-32) and ``outside``, an array of out-of-fold counts."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slices(batches, _SLICE_BYTES):
            for lang, fold in set(zip(batch["lang"], batch["fold"])):
                in_group = pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["fold"], fold)
                )
                ngrams = CharNgrams(batch["text"].filter(in_group).to_pylist(), order)
                utf32 = pa.array(map(bytes, ngrams.distinct.astype("<u4")), pa.binary())
                keys = {
                    "lang": pa.repeat(lang, len(utf32)),
                    "fold": pa.repeat(fold, len(utf32)),
                }
                yield pa.record_batch(
                    {**keys, "gram": utf32, "count": np.bincount(ngrams.codes)}
                )

    partials = sample.mapInArrow(
        count_partition, "lang string, fold int, gram binary, count long"
    )
    out_of_fold = (
        F.sum(F.when(F.col("fold") != fold, F.col("count"))) for fold in range(_FOLDS)
    )
    return partials.groupBy("lang", "gram").agg(F.array(*out_of_fold).alias("outside"))


def _fit_models(counts: DataFrame, order: int, left_out: int) -> LanguageModels:
    """Fit models on all folds except ``left_out``.

    Until calibrated, each threshold is the entropy of a uniform distribution over the alphabet.
    """
    train_df = counts.select(
        "lang", "gram", F.col("outside")[left_out].alias("count")
    ).dropna()
    if train_df.count() > _MAX_NGRAMS:
        raise JobError(
            "the models are too large to broadcast; lower sample_chars or order"
        )
    table = train_df.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    models = []
    limits = np.zeros((len(languages), 3))
    for row, lang in enumerate(languages):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_pylist()), "<u4"
        ).reshape(-1, order)
        models.append(CharacterModel.estimate(ngrams, lang_counts["count"].to_numpy()))
        # A small sample may not cover the language's full alphabet.
        limits[row, 0] = math.log2(
            max(len(np.unique(ngrams[:, -1])), _MIN_ALPHABET_SIZE)
        )
    return LanguageModels(order, languages, models, limits)


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _get_correct_predictions(labelled: DataFrame, models: LanguageModels) -> DataFrame:
    """Return metrics for correctly classified texts, the ones checked against their own limit."""
    prediction = _predict_language(labelled, models, F.col("text")).alias("verdict")
    correct = (
        spread(labelled)
        .select("lang", _text_digest(), prediction)
        .filter("lang = verdict.lang_pred")
    )
    return correct.select("lang", "digest", "verdict.cross_entropy", "verdict.n_scored")


def _calibrate(models: LanguageModels, held_out: DataFrame, false_rejections: float):
    """Calibrate the rejection thresholds from the cross-entropies of held-out texts.

    The variance is fitted as ``a + b / n``: variation between texts plus sampling noise in short
    ones. A language with too few texts blends in the pooled variance of all languages in
    proportion to its shortfall, and the uniform baseline enters its mean with the weight of at
    most one text.
    """
    bits = F.col("cross_entropy")
    inv_length = 1 / F.col("n_scored")
    mean, variance = F.avg(bits), F.var_pop(bits)
    # The slope of (bits - mean)^2, expanded to avoid shuffling a language's texts to one partition.
    slope = F.regr_slope(bits * bits, inv_length) - 2 * mean * F.regr_slope(
        bits, inv_length
    )
    sampling_var = F.zeroifnull(slope) * F.avg(inv_length)
    # A corpus may have few very short or very long texts, so clamp both terms away from zero.
    sampling_var = F.least(F.greatest(sampling_var, variance / 4), variance * 3 / 4)
    stats_df = held_out.groupBy("lang").agg(
        F.count("*"), mean, variance - sampling_var, sampling_var / F.avg(inv_length)
    )
    stats = np.zeros((len(models.languages), 4))
    for lang, *lang_stats in stats_df.collect():
        stats[models.languages.index(lang)] = lang_stats

    counts, means, var_terms = np.hsplit(stats, [1, 2])
    shrinkage = np.maximum(1 - counts / _MIN_CALIBRATION_TEXTS, 0)
    pooled = (counts * var_terms).sum(axis=0) / max(counts.sum(), 1)
    var_terms = (1 - shrinkage) * var_terms + shrinkage * pooled
    means = (counts * means + shrinkage * models.limits[:, :1]) / (counts + shrinkage)
    return replace(
        models, limits=np.hstack([means, (1 / false_rejections - 1) * var_terms])
    )


def _predict_language(df: DataFrame, trained: LanguageModels, text: Column) -> Column:
    order = trained.order
    languages = trained.languages
    limits = trained.limits
    get_models = broadcast_with_worker_cache(
        df.sparkSession,
        lambda arrays: [CharacterModel(*model_arrays) for model_arrays in arrays],
        [astuple(model) for model in trained.models],
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in slices([pa.record_batch({"text": texts})], _SLICE_BYTES):
            ngrams = CharNgrams(batch["text"].to_pylist(), order)
            entropies = cross_entropies(ngrams, get_models())
            predictions.append(
                _classify_entropies(entropies, ngrams.lengths, languages, limits)
            )
        return pa.concat_arrays(predictions)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return predict.asNondeterministic()(text)


def _classify_entropies(
    entropies: np.ndarray, lengths: np.ndarray, languages: list[str], limits: np.ndarray
) -> pa.StructArray:
    scorable = (lengths > 0) & bool(languages)
    best_lang = np.full(len(lengths), len(languages))
    scores = np.zeros(len(lengths))
    best_entropy = np.zeros(len(lengths))
    rejected = lengths == 0
    if scorable.any():
        entropies = entropies[scorable]
        sizes = lengths[scorable]
        best_lang[scorable], best_entropy[scorable] = entropies.argmin(
            axis=1
        ), entropies.min(axis=1)
        # Characters are far from independent, so scale the evidence by sqrt(length).
        scaled_gaps = (entropies - best_entropy[scorable, None]) * np.sqrt(sizes)[
            :, None
        ]
        scores[scorable] = 1 / np.exp2(-scaled_gaps).sum(axis=1)
        mean, a, b = limits[best_lang[scorable]].T
        rejected[scorable] = best_entropy[scorable] > mean + np.sqrt(a + b / sizes)
    predictions = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_lang),
        "score": scores,
        "cross_entropy": pa.array(best_entropy, mask=~scorable),
        "n_scored": lengths,
        "rejected": rejected,
    }
    return pa.record_batch(predictions).to_struct_array()

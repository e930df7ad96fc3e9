import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quaywork.llm import queries
from quaywork.llm.kneser_ney import CharacterModel, CharNgrams, cross_entropies
from quaywork.llm.language_id import drop_rejected, identify_languages, train_languages
from tests.llm.corpora import (
    make_documents_table,
    is_held_out,
    generate_text,
    read_texts,
    create_text_df,
)


def extract_trigrams(text: str) -> list[str]:
    padded = f"\0\0 {text} "
    return [padded[i : i + 3] for i in range(1, len(padded) - 2)]


def reference_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        ngram[1:], Counter(longer[1:] for longer in counts)
    )
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 10 + n % 90, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 200)
    ]
    return spark.createDataFrame(make_documents_table(rows))


@pytest.fixture(scope="module")
def models(labelled):
    return train_languages(labelled)


def test_cross_entropies_match_recursive_reference():
    training_texts = [generate_text(1), generate_text(2, 30, "bb")]
    texts = [generate_text(3, 9), "xy ka", generate_text(4, 5, "cc")]
    ngrams = CharNgrams(training_texts, 3)
    model = CharacterModel.estimate(ngrams.distinct, np.bincount(ngrams.codes))
    counts = Counter(
        ngram for text in training_texts for ngram in extract_trigrams(text)
    )
    surprisals = (
        [-math.log2(reference_probability(g, counts)) for g in extract_trigrams(text)]
        for text in texts
    )
    expected = list(map(np.mean, surprisals))
    noisy_texts = [
        "",
        *(f" 12 {text.upper().replace(' ', ', ')}!" for text in texts),
        "4",
    ]
    actual = cross_entropies(CharNgrams(noisy_texts, 3), [model]).ravel()
    assert actual == pytest.approx([0, *expected, 0], rel=1e-5)


def test_held_out_documents_are_classified_correctly_and_accepted(spark, data_root):
    folder = data_root / "sf0.01"
    documents = pq.read_table(folder / "documents.parquet").to_pydict()
    lang_by_id = dict(zip(documents["doc_id"], documents["lang"]))
    held_out_rows = (
        queries.predicted_languages(spark, str(folder)).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in held_out_rows])
        > 0.97
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02


def test_returns_prediction_for_every_row(spark, corpus):
    rows = queries.predicted_languages(spark, corpus).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(
        (n, is_held_out(n, 5), not any(map(str.isalpha, text)))
        for n, text in read_texts(corpus)
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_rejects_unknown_languages_and_accepts_known_ones(spark, models):
    known_texts = [
        generate_text(1000 + n, 2 + n * n, lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    unknown_texts = [
        generate_text(1, 40, "cc"),
        "qxj wvq bdfg yqy cjx " * 9,
        "123",
        None,
    ]
    rows = sorted(
        identify_languages(
            create_text_df(spark, known_texts + unknown_texts), models
        ).collect()
    )
    assert [row.lang_pred for row in rows[:40]] == ["aa", "bb"] * 20
    assert [row.rejected for row in rows] == [False] * 40 + [True] * 4


@pytest.mark.parametrize(("common", "rare"), [(150, 99), (150, 4), (150, 1), (0, 1)])
def test_rare_language_model_accepts_in_language_and_rejects_mixed_texts(
    spark, common, rare
):
    labels = ["aa"] * common + ["bb"] * rare
    rows = [
        (n, generate_text(n, 60 + n % 90, lang), lang) for n, lang in enumerate(labels)
    ]
    models = train_languages(spark.createDataFrame(make_documents_table(rows)))
    in_language_texts = [generate_text(1000 + n, 20 + 9 * n, "bb") for n in range(20)]
    mixed_texts = [
        f"{generate_text(n, 30, 'bb')} {generate_text(n, 60, 'cc')}" for n in range(20)
    ]
    predictions = sorted(
        identify_languages(
            create_text_df(spark, in_language_texts + mixed_texts), models
        ).collect()
    )
    assert {row.lang_pred for row in predictions} == {"bb"}
    assert [row.rejected for row in predictions] == [False] * 20 + [True] * 20
    assert np.isfinite(models.limits).all()


def test_calibration_uses_distinct_texts_outside_training_sample(spark):
    texts = [generate_text(n, 40 + n) for n in range(120)]
    rows = [(n, text, "aa") for n, text in enumerate(texts * 2 + texts[:1] * 50)]
    models = train_languages(
        spark.createDataFrame(make_documents_table(rows)), sample_chars=1
    )

    predictions_df = identify_languages(create_text_df(spark, texts), models)
    _training_row, *calibration_rows = sorted(
        predictions_df.select("cross_entropy", "n_scored").collect()
    )
    entropies, lengths = np.array(calibration_rows).T
    slope = np.polyfit(1 / lengths, (entropies - entropies.mean()) ** 2, 1)[0]
    mean_inverse_length = np.mean(1 / lengths)
    sampling_variance = np.clip(
        slope * mean_inverse_length, entropies.var() / 4, entropies.var() * 3 / 4
    )
    variance_terms = np.array(
        [entropies.var() - sampling_variance, sampling_variance / mean_inverse_length]
    )
    assert models.limits[0] == pytest.approx(
        [entropies.mean(), *variance_terms * (1 / 0.003 - 1)]
    )


def test_drop_rejected_preserves_columns_and_fills_only_missing_labels(spark, models):
    rows = [
        (1, generate_text(1), "xx"),
        (2, generate_text(2, lang="bb"), None),
        (3, generate_text(3, lang="cc"), "aa"),
    ]
    docs_df = spark.createDataFrame(make_documents_table(rows))
    accepted_df = drop_rejected(docs_df, models)
    assert accepted_df.columns == docs_df.columns
    assert {row.doc_id: row.lang for row in accepted_df.collect()} == {1: "xx", 2: "bb"}


def test_sample_size_limits_model_size(labelled, models):
    small_models = train_languages(labelled, sample_chars=1)
    assert small_models.languages == ["aa", "bb"]
    assert all(
        len(s.gram_hashes) < len(m.gram_hashes)
        for s, m in zip(small_models.models, models.models)
    )


def test_accepts_texts_with_letters_when_no_usable_labels_exist(spark):
    docs_df = spark.createDataFrame(
        make_documents_table([(1, "word", None), (2, "42", "aa")])
    )
    rows = sorted(identify_languages(docs_df, train_languages(docs_df)).collect())
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from quaywork.llm import key_tables, queries
from quaywork.llm.ppm import score_adaptively, score_ppm, train_ppm
from quaywork.llm.unigram import score_unigrams
from quaywork.session import settings
from tests.llm.corpora import is_held_out, generate_text, read_texts, create_text_df


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM method C with exclusion."""

    def __init__(self, train_texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.probability = cache(self._probability)
        for (context, byte), count in Counter(
            e for t in train_texts for e in self.events(t)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][byte] += count

    def events(self, text: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + text.encode().lower() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def _probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            seen = self.followers.get(context[start:], {})
            counts = {symbol: n for symbol, n in seen.items() if symbol not in excluded}
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def tokens(text: str) -> list[bytes | None]:
    return [*text.encode().lower().split(), None]


def reference_unigram_scores(texts: list[str], train_texts: list[str]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    divisor = total + 0.1 * (len(counts) + 1)
    freqs_per_text = ([counts[token] for token in tokens(text)] for text in texts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 0.1) / divisor) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


def test_scores_match_reference_models(spark, corpus):
    docs = read_texts(corpus)
    train_texts = [text for doc_id, text in docs if not is_held_out(doc_id, 10)]
    model = ReferencePpm(train_texts, 5)
    baseline = reference_unigram_scores([text for _, text in docs], train_texts)
    expected = [
        (doc_id, is_held_out(doc_id, 10), *unigram_stats, model.score(text))
        for (doc_id, text), unigram_stats in zip(docs, baseline)
    ]
    actual = [row[:7] for row in queries.model_scores(spark, corpus).collect()]
    for row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "abc"], 2)
    for context in (b"br", b"ca", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_rare_key_scores_match_reference_with_shuffle_joins(spark):
    train_texts = [generate_text(n) for n in range(20)]
    texts = [
        train_texts[0],
        generate_text(50),
        generate_text(51, lang="bb"),
        generate_text(52, lang="cc"),
        "",
    ]
    docs_df = create_text_df(spark, texts)
    train_df = create_text_df(spark, train_texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ppm_rows = sorted(
            score_ppm(docs_df, train_ppm(train_df, 3), frequent_keys=60).collect()
        )
        unigram_rows = sorted(
            score_unigrams(docs_df, train_df, frequent_keys=10).collect()
        )
    model = ReferencePpm(train_texts, 3)
    baseline = reference_unigram_scores(texts, train_texts)
    assert [row.score for row in ppm_rows] == pytest.approx(
        list(map(model.score, texts))
    )
    assert [row[2:] for row in unigram_rows] == list(map(pytest.approx, baseline))
    assert ppm_rows[1].bits_per_byte < 3 and ppm_rows[2].bits_per_byte > 8


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_ppm(
        create_text_df(spark, ["abc", None]),
        train_ppm(create_text_df(spark, []), order=6),
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


def reference_adaptive_score(text: str, order: int, max_contexts: int) -> float:
    model, score = ReferencePpm([], order), 0.0
    for context, byte in model.events(text):
        if len(model.followers) > max_contexts:
            model.followers.clear()
        model.probability.cache_clear()
        score += math.log10(model.probability(context, byte))
        for start in range(order + 1):
            model.followers[context[start:]][byte] += 1
    return score


@pytest.mark.parametrize("order, max_contexts", [(0, 10), (5, 100_000), (3, 50)])
def test_adaptive_scores_match_reference_model(spark, order, max_contexts):
    texts = [
        None,
        "",
        "Abracadabra \U0001f600",
        generate_text(1),
        generate_text(1),
        generate_text(2, 3000),
        "ab" * 500,
    ]
    rows = sorted(
        score_adaptively(create_text_df(spark, texts), order, max_contexts).collect()
    )
    expected = [
        reference_adaptive_score(text or "", order, max_contexts) for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert (
        rows[0].bits_per_byte == 8
        and rows[-1].bits_per_byte < rows[3].bits_per_byte / 2
    )


def test_adaptive_scoring_handles_empty_input(spark):
    assert score_adaptively(create_text_df(spark, [])).collect() == []


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    original_slices = key_tables.slices

    def slice_with_size_check(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_slices([batch], max_bytes)

    monkeypatch.setattr(key_tables, "slices", slice_with_size_check)
    num_docs = 30 * spark.sparkContext.defaultParallelism
    df = spark.range(num_docs).selectExpr(
        "id AS doc_id", "repeat('wavelength ', 10000) AS text"
    )
    assert {row.n_known for row in score_unigrams(df, df).collect()} == {10_001}
    counts = [row["count"] for row in train_ppm(df, order=0).edges.rows.collect()]
    assert sorted(counts) == [num_docs, *[num_docs * 10_000] * 9, num_docs * 20_000]

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaywork.errors import JobError
from quaywork.llm import queries
from quaywork.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from quaywork.llm.packing_plan import (
    best_fit_decreasing,
    solve_pricing_knapsack,
    plan_packing,
    solve_configurations,
)
from quaywork.llm.tokens import pack_ids
from tests.llm.corpora import generate_text, read_texts, create_text_df


def count_gapless_sequences(chunks, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    assert set(sequence_lengths) == set(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_chunks_match_tokenizer_and_packing_is_near_optimal(spark, corpus, tokenizer):
    expected = Counter()
    for doc_id, text in read_texts(corpus):
        ids = [*tokenizer.encode(text).ids, 0]
        for index, start in enumerate(range(0, len(ids), 2048)):
            chunk_ids = ids[start : start + 2048]
            expected[
                doc_id, index, start, len(chunk_ids), zlib.crc32(pack_ids(chunk_ids))
            ] += 1
    chunks = queries.packed_pieces(spark, corpus).collect()
    assert Counter(chunk[:5] for chunk in chunks) == expected
    volume_bound = math.ceil(sum(chunk.length for chunk in chunks) / 2048)
    large_chunk_bound = sum(chunk.length > 1024 for chunk in chunks)
    assert (
        count_gapless_sequences(chunks, 2048)
        <= max(volume_bound, large_chunk_bound) + 1
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=30))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts) and num_sequences > 0
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert [assigned_counts[length] for length in range(1, len(counts) + 1)] == counts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), min_size=4, max_size=4))
def test_pricing_knapsack_finds_highest_value_pattern(prices):
    sizes, prices = np.array([3, 5, 7, 11]), np.array(prices, float)
    selected = list(solve_pricing_knapsack(sizes, prices, 19))
    feasible_patterns = (
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 19
    )
    assert sizes[selected].sum() <= 19
    assert prices[selected].sum() == max(
        prices @ counts for counts in feasible_patterns
    )


def test_configuration_lp_outperforms_best_fit_decreasing():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([1200, 600, 600, 600])
    histogram = np.bincount(sizes, demands, 101).astype(int)
    assert best_fit_decreasing(Counter(), histogram).total() == 1100
    assert sum(amount for _, amount in solve_configurations(sizes, demands, 100)) < 915
    assert plan_packing(histogram).total() < 915


def test_plan_has_negligible_padding_for_billions_of_chunks():
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 0.9, 200_000).astype(int) % 2048 + 1
    )
    histogram = np.bincount(lengths, minlength=2049) * 50_000
    assert plan_packing(histogram).total() < 1.001 * histogram @ np.arange(2049) / 2048


def test_assignment_handles_skewed_chunk_lengths(spark):
    length = F.when(F.col("id") % 3 > 0, 20).otherwise(F.col("id") % 64 + 1)
    chunks_df = spark.range(9000).withColumns(
        {
            "doc_id": F.col("id"),
            "piece": F.lit(0),
            "length": length,
            "offset": F.lit("old"),
        }
    )
    chunks = assign_chunks_to_sequences(
        chunks_df.withColumn("group", F.lit("kept")), 64
    ).collect()
    assert len(chunks) == 9000 and {chunk.group for chunk in chunks} == {"kept"}
    assert (
        count_gapless_sequences(chunks, 64) < 1.05 * sum(c.length for c in chunks) / 64
    )
    with pytest.raises(JobError):
        assign_chunks_to_sequences(chunks_df, 63)


def test_sequences_concatenate_chunks_in_offset_order(spark):
    docs_df = create_text_df(spark, [generate_text(n, n) for n in range(30)])
    packed_df = pack_documents(
        docs_df, queries.get_tokenizer_path(), capacity=32, end_id=7
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)
    for seq in assemble_sequences(packed_df).collect():
        seq_chunks = [chunk for chunk in chunks if chunk.sequence_id == seq.sequence_id]
        assert seq.ids == b"".join(chunk.ids for chunk in seq_chunks)
        assert list(zip(seq.doc_ids, seq.lengths)) == [
            (c.doc_id, c.length) for c in seq_chunks
        ]

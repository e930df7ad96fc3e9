import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywork.errors import SourceNotFoundError
from quaywork.llm import queries
from quaywork.llm.pfor import decode_frame, encode_frame
from quaywork.llm.token_files import read_token_files, write_token_files
from quaywork.llm.tokens import pack_ids
from tests.llm.corpora import generate_text, read_texts, create_text_df

TOKEN_ID_RUNS = st.lists(
    st.tuples(st.integers(0, 40) | st.integers(0, 2**32 - 1), st.integers(1, 60))
)


@settings(deadline=None, database=None)
@given(
    TOKEN_ID_RUNS,
    st.sampled_from([0.01, 0.5, 0.9, 1.0]),
    st.integers(0, 700),
    st.integers(0, 700),
)
def test_any_frame_slice_round_trips(runs, percentile, start, size):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    frame = encode_frame(ids, percentile)
    assert decode_frame(frame).tolist() == ids.tolist()
    assert (
        decode_frame(frame, start, start + size).tolist()
        == ids[start : start + size].tolist()
    )


@pytest.mark.parametrize("width", range(33))
def test_every_bit_width_round_trips(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000).astype(np.uint32)
    assert decode_frame(encode_frame(ids)).tolist() == ids.tolist()


def test_outliers_are_patched_without_increasing_block_bit_width():
    ids = 40_000 + np.random.default_rng(0).integers(0, 16, 12_800).astype(np.uint32)
    ids[::50] = 4_000_000_000
    assert 8 * len(encode_frame(ids)) / len(ids) < 6
    assert 8 * len(encode_frame(ids, percentile=1.0)) / len(ids) > 32


def test_decode_rejects_invalid_frame():
    with pytest.raises(ValueError):
        decode_frame(b"no frame at all")


def test_token_files_match_tokenizer_in_document_order(spark, corpus, tokenizer):
    encoded = [
        (doc_id, [*tokenizer.encode(text).ids, 1])
        for doc_id, text in read_texts(corpus)
    ]
    rows = sorted(
        queries.token_stream(spark, corpus).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(pack_ids(ids))) for doc_id, ids in encoded
    )
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_reads_document_range_across_frames_and_shards(spark, tmp_path):
    docs_df = create_text_df(spark, [generate_text(n, 3000) * 6 for n in range(60)])
    path = str(tmp_path / "tokens")
    write_token_files(
        docs_df, path, queries.get_tokenizer_path(), end_id=70_000, shards=2
    )
    assert spark.read.parquet(f"{path}/frames").count() > 3
    all_rows = sorted(read_token_files(spark, path).collect())
    assert all(row.ids.endswith(pack_ids([70_000])) for row in all_rows)
    assert sorted(read_token_files(spark, path, (11, 47)).collect()) == all_rows[11:48]


def test_read_rejects_incomplete_dataset(spark, tmp_path):
    (tmp_path / "frames").mkdir()
    with pytest.raises(SourceNotFoundError):
        read_token_files(spark, str(tmp_path))

import hashlib
import json
import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaywork.llm import bpe, queries, tokens
from quaywork.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts, create_text_df

MERGES = [
    tuple(pair.split("+")) for pair in "a+a a+b$ b+a aa+aa ba+aa aa+ab$ b+b".split()
]
EDGE_CASE_FRAGMENTS = [
    *"aJS7.,!'<|> \n\x01\x0b\x1c\xa0\u030c\u0338\u03a3",
    "'s",
    "The",
    "<|endoftext|>",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_matches_tokenizers_library(spark, corpus, tokenizer):
    expected = Counter()
    for doc_id, text in read_texts(corpus):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)
        ] += 1
    assert (
        Counter(map(tuple, queries.bpe_round_trip(spark, corpus).collect())) == expected
    )


def test_whitespace_preserving_tokenizer_round_trips_losslessly(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs_df = create_text_df(spark, EDGE_CASE_TEXTS)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    encoded_df = bpe.encode(docs_df, path)
    assert [row.ids for row in sorted(encoded_df.collect())] == expected
    assert [row.text for row in sorted(bpe.decode(encoded_df, path).collect())] == texts
    library_rows = sorted(tokens.tokenize(docs_df, path, end_id=9).collect())
    assert [row.ids for row in library_rows] == [
        tokens.pack_ids([*ids, 9]) for ids in expected
    ]


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None), (2, []), (3, [500, None, -1, 10**6, 600])]
    encoded_df = create_small_df(spark, rows, "doc_id long, ids array<int>")
    decoded = dict(bpe.decode(encoded_df, queries.get_tokenizer_path()).collect())
    assert decoded == {1: "", 2: "", 3: tokenizer.decode([500, 600])}


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=40), st.permutations(MERGES))
def test_scan_merge_matches_heap_merge(word, merges):
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert bpe.merge_by_scanning(word, "$", ranks) == bpe.merge_by_heap(
        word, "$", ranks
    )


@pytest.fixture(scope="module")
def cached_encoder(spark):
    return tokens.broadcast_encoder(spark, queries.get_tokenizer_path())()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30)
)
def test_cached_run_encoding_matches_full_text_encoding(
    tokenizer, cached_encoder, pieces
):
    text = "".join(pieces)
    assert cached_encoder([text.encode()]) == [
        tokens.pack_ids(tokenizer.encode(text).ids)
    ]


def test_full_run_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_RUNS", 4)
    tokenizer_config = json.loads(Path(queries.get_tokenizer_path()).read_text("utf-8"))
    encode = tokens.with_run_cache(
        lambda runs: [run.upper() for run in runs], tokenizer_config
    )
    for text in (b"a b c d e f a", b"f e " + b"g" * 99, b"a f h"):
        assert encode([text, b""]) == [text.upper().replace(b" ", b""), b""]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(Path(queries.get_tokenizer_path()).read_text("utf-8"))
    tokenizer_config["model"]["continuing_subword_prefix"] = "##"
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError):
        bpe.encode(create_text_df(spark, ["text"]), str(tmp_path / "other.json"))

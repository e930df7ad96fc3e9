"""Byte-pair encoding and decoding over a contiguous rank array.

A word is represented by its token boundaries and the merge rank of each adjacent pair. Each merge
finds the lowest rank with a linear scan, deletes that boundary and recomputes the two neighbouring
ranks. This is faster than a heap for typical words, so a heap is only used for very long ones,
where scanning would take quadratic time.

The operators read a byte-level BPE file from the ``tokenizers`` library and match its output. They
reuse its normalizer and pre-tokenizer, whose Unicode tables differ from Python's. Special token
handling, merging and decoding are implemented here.
"""

import heapq
import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quaywork.llm.corpus import (
    Batches,
    broadcast_with_worker_cache,
    slices,
    select_texts,
    to_utf8_bytes,
)
from quaywork.llm.tokens import (
    ID_BYTES,
    SLICE_BYTES,
    pack_ids,
    read_tokenizer,
    with_run_cache,
)

_NO_MERGE = 1 << 29
_MAX_LINEAR_SCAN_LENGTH = 200
_WORD_CACHE_SIZE = 1 << 17
_ROWS_PER_DECODE = 256


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and ``ids``. Null or empty text has no ids.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null and unknown ids are skipped."""
    get_codec = _broadcast_codec(encoded_df, tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_DECODE):
                doc_ids, ids = batch.slice(offset, _ROWS_PER_DECODE).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": get_codec().decode(ids)}
                )

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` text in one pass, to detect lossy tokenization."""
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES):
            ids = get_codec().encode(batch["text"])
            decoded = get_codec().decode(ids)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}
            )

    return select_texts(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


def merge_by_scanning(
    word: str, suffix: str, merges: dict[tuple[str, str], int]
) -> list[str]:
    """Tokenize ``word`` with ``suffix`` on its last character. Rank ties merge leftmost first."""
    get_rank, suffixed = merges.get, word + suffix
    bounds = [*range(len(word)), len(suffixed)]
    ranks = [
        get_rank(pair, _NO_MERGE) for pair in pairwise([*word[:-1], word[-1] + suffix])
    ]
    while ranks and (min_rank := min(ranks)) < _NO_MERGE:
        index = ranks.index(min_rank)
        del bounds[index + 1], ranks[index]
        start, end = bounds[index], bounds[index + 1]
        merged = suffixed[start:end]
        if index > 0:
            ranks[index - 1] = get_rank(
                (suffixed[bounds[index - 1] : start], merged), _NO_MERGE
            )
        if index < len(ranks):
            ranks[index] = get_rank(
                (merged, suffixed[end : bounds[index + 2]]), _NO_MERGE
            )
    return [suffixed[start:end] for start, end in pairwise(bounds)]


def merge_by_heap(
    word: str, suffix: str, merges: dict[tuple[str, str], int]
) -> list[str]:
    """Return the same tokens as :func:`merge_by_scanning` in O(n log n) time."""
    suffixed, length = word + suffix, len(word)
    token_ends = [*range(1, length), len(suffixed)]
    prev_starts = list(range(-1, length - 1))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := token_ends[start]) < length:
            end = token_ends[middle]
            if (
                rank := merges.get((suffixed[start:middle], suffixed[middle:end]))
            ) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for start in range(length):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle] = end, 0
            if end < length:
                prev_starts[end] = start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [suffixed[start:end] for start, end in enumerate(token_ends) if end]


def _broadcast_codec(df: DataFrame, tokenizer_file: str):
    source = read_tokenizer(df.sparkSession, tokenizer_file)
    if not _is_supported(json.loads(source)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return broadcast_with_worker_cache(df.sparkSession, _Codec, source)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    suffixes = "", model.get("end_of_word_suffix") or ""
    unsupported_flags = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        unsupported_flags.append("normalized")
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            char + suffix in model["vocab"]
            for char in _byte_alphabet()
            for suffix in suffixes
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
    )


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to themselves; the other bytes get code points from U+0100 up.
    """
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


class _Codec:
    """Encodes and decodes Arrow columns using a tokenizer's JSON definition."""

    def __init__(self, source: str):
        config = json.loads(source)
        model = config["model"]
        tokenizer = Tokenizer.from_str(source)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._suffix = model["end_of_word_suffix"] or ""
        self._merges = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._ids = model["vocab"] | special_tokens
        self._short_word_ids = lru_cache(_WORD_CACHE_SIZE)(self._word_ids)
        self._encode_all = with_run_cache(self._encode_texts, config)

        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        self._separator = b"" if config["decoder"] else b" "
        alphabet = _byte_alphabet() if config["decoder"] else {}
        tokens: list[bytes | None] = [None] * (max(self._ids.values()) + 1)
        for token, token_id in self._ids.items():
            is_byte_level = alphabet.keys() >= set(token)
            tokens[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._tokens = pa.array([*tokens, None], pa.binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        packed = self._encode_all(to_utf8_bytes(column))
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        ids = np.frombuffer(b"".join(packed), "<i4")
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, column: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = column.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.cumsum([0, *column.value_lengths().fill_null(0).to_numpy()])
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        tokens_by_row = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(tokens_by_row, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_texts(self, raw_texts: Sequence[bytes]) -> list[bytes]:
        return [b"".join(self._ids_by_word(text.decode())) for text in raw_texts]

    def _ids_by_word(self, text: str) -> Iterator[bytes]:
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield pack_ids([self._ids[segment]])
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                if len(word) <= _MAX_LINEAR_SCAN_LENGTH:
                    yield self._short_word_ids(word)
                else:
                    yield self._word_ids(word, merge_by_heap)

    def _word_ids(self, word: str, merge_fn=merge_by_scanning) -> bytes:
        return pack_ids(
            [self._ids[token] for token in merge_fn(word, self._suffix, self._merges)]
        )

"""Tokenization with the ``tokenizers`` library.

Token ids are passed between operators as one binary value of little-endian unsigned 32-bit
integers, which Spark can copy, slice and checksum without processing each id.
"""

import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quaywork.llm.corpus import (
    Batches,
    broadcast_with_worker_cache,
    slices,
    select_texts,
    to_utf8_bytes,
)
from quaywork.storage.location import Location

ID_BYTES = 4
SLICE_BYTES = 2 << 20

# Takes UTF-8 texts and returns the packed token ids of each.
Encoder = Callable[[Sequence[bytes]], list[bytes]]

_CACHED_RUNS = 1_000_000
_MAX_CACHED_RUN_LENGTH = 40
_RUNS_PER_CALL = 64
_RUN_SEPARATOR = b"\x01"

# Byte lookup table: 1 for a letter, 2 for punctuation that ends the preceding word. The excluded
# punctuation may be part of a contraction or a special token.
_BYTE_CLASSES = bytes(
    (char in string.ascii_letters)
    + 2 * (char in string.punctuation and char not in "'<|>")
    for char in map(chr, range(256))
)

# Tokenizer pipeline steps that process a run of non-whitespace characters regardless of context.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WHITESPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each ``doc_id`` and the packed ``ids`` of its full text, with ``end_id`` appended."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    end_token = pack_ids([end_id])

    def encode_batches(batches: Batches) -> Batches:
        for batch in slices(batches, SLICE_BYTES):
            ids = [
                packed + end_token
                for packed in get_encoder()(to_utf8_bytes(batch["text"]))
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            )

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return an encoder getter for tasks, with special tokens, truncation and padding disabled."""
    return broadcast_with_worker_cache(
        spark, _build_encoder, read_tokenizer(spark, tokenizer_file)
    )


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as text from a URI or a local path on the driver."""
    return (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text("utf-8")
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def with_run_cache(encode: Encoder, config: dict) -> Encoder:
    """Cache the token ids of each run of non-whitespace characters, if the tokenizer supports it.

    The tokenizer must be case-insensitive, drop whitespace and never merge across it. A text's ids
    are then the concatenated ids of its runs, most of which repeat. For any other tokenizer,
    ``encode`` is returned unchanged.
    """
    return _RunCache(encode) if _supports_run_cache(config) else encode


class _RunCache:
    def __init__(self, encode: Encoder):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        [self._divider] = encode([_RUN_SEPARATOR])

    def __call__(self, raw_texts: Sequence[bytes]) -> list[bytes]:
        runs = pc.ascii_split_whitespace(_separate_punctuation(raw_texts))
        dict_array = runs.flatten().dictionary_encode()
        distinct = dict_array.dictionary
        distinct = pc.if_else(
            pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct
        )
        ids = pa.array(self._ids_of(to_utf8_bytes(distinct)), pa.binary()).take(
            dict_array.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(runs.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, runs: list[bytes]) -> list[bytes]:
        cache = self._known
        misses = set(filterfalse(cache.__contains__, runs))
        for batch in batched(misses, _RUNS_PER_CALL):
            cache.update(
                zip(batch, _encode_run_batch(self._encode, batch, self._divider))
            )
        ids = list(map(cache.__getitem__, runs))

        for run in misses:
            if len(run) > _MAX_CACHED_RUN_LENGTH:
                del cache[run]
        # Frequent runs tend to be cached early, so evict the newest entries first.
        if len(cache) > _CACHED_RUNS:
            for _ in range(len(cache) - _CACHED_RUNS * 3 // 4):
                cache.popitem()
        return ids


def _separate_punctuation(raw_texts: Sequence[bytes]) -> pa.Array:
    """Insert a space between each word and its trailing punctuation to increase cache hits."""
    joined = b" ".join([*raw_texts, b""])
    byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    offsets = np.cumsum([0, *(len(text) + 1 for text in raw_texts)], dtype=np.int64)
    offsets += np.searchsorted(boundaries, offsets)
    spaced = np.insert(np.frombuffer(joined, np.uint8), boundaries, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(raw_texts), *map(pa.py_buffer, (offsets, spaced))
    )


def _encode_run_batch(
    encode: Encoder, runs: Sequence[bytes], sep_ids: bytes
) -> list[bytes]:
    """Encode runs as a single separator-delimited text, which halves the cost per run.

    Fall back to encoding each run separately if ``sep_ids`` is not one token or occurs elsewhere.
    """
    [joined] = encode([(b" %b " % _RUN_SEPARATOR).join(runs)])
    if len(sep_ids) == ID_BYTES:
        sep_idx = np.flatnonzero(
            np.frombuffer(joined, "<u4") == int.from_bytes(sep_ids, "little")
        )
        if len(sep_idx) == len(runs) - 1:
            offsets = [-ID_BYTES, *(sep_idx * ID_BYTES).tolist(), len(joined)]
            return [joined[start + ID_BYTES : end] for start, end in pairwise(offsets)]
    return encode(runs)


def _build_encoder(source: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(raw_texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in raw_texts]
        encodings = tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [pack_ids(encoding.ids) for encoding in encodings]

    return with_run_cache(encode, json.loads(source))


def _supports_run_cache(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    return (
        normalizers == _LOCAL_NORMALIZERS
        and pre_tokenizers == [_WHITESPACE_DROPPING_SPLIT, _BYTE_LEVEL_PRE_TOKENIZER]
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", t["content"]) for t in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )

import hashlib
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from quaywork.llm import queries
from quaywork.llm.order_minhash import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from quaywork.session import create_small_df
from tests.llm.corpora import generate_text, read_texts
from tests.plans import uses_python_udf


def chained_hash(parts) -> int:
    """Reproduce Spark's multi-column ``xxhash64``, where each value's hash seeds the next."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def reference_fingerprint(text: str) -> str:
    """Compute Order MinHash naively, finding the smallest k-mers separately for each permutation."""
    words = re.findall("[^\\s\u0e00-\u0e7f\u3040-\u9fff]+|\\S", text.lower(), re.ASCII)
    occurrences, kmers = Counter(), []
    for position in range(max(len(words) - 4, 1)):
        kmer = (
            chained_hash(word.encode() for word in words[position : position + 5]) >> 30
        )
        occurrences[kmer] += 1
        occurrence_hash = (
            chained_hash(
                [struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])]
            )
            >> 30
        )
        kmers.append((position, occurrence_hash))
    signature = ""
    anchors = (hashlib.sha256(f"anchor {n}".encode()).digest()[:8] for n in range(64))
    for anchor in sorted(int.from_bytes(raw, signed=True) >> 30 for raw in anchors):
        smallest = (
            sorted(kmers, key=lambda kmer: (kmer[1] - anchor) % 2**34)[:2] * 2
        )[:2]
        ordered_hashes = (
            struct.pack("<q", occurrence_hash)
            for _, occurrence_hash in sorted(smallest)
        )
        signature += f"{chained_hash(ordered_hashes) % 16**6:06x}"
    return signature


def test_fingerprints_match_reference_without_python_udfs(spark, corpus):
    actual_df = fingerprint_documents(queries.read_input(spark, corpus, "documents"))
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text in read_texts(corpus)
    )
    assert Counter(map(tuple, actual_df.collect())) == expected
    assert not uses_python_udf(actual_df)


def test_similarity_decreases_with_edits_and_reordering(spark):
    passages = [generate_text(n, 200) for n in range(20)]
    variants = {
        "equal": passages,
        "touched": [*passages[:19], generate_text(77, 200)],
        "reversed": passages[::-1],
        "halved": [*passages[:10], generate_text(78, 2000)],
        "doubled": passages * 2,
        "unrelated": [generate_text(79, 4000)],
    }
    rows = [
        (name, " ".join(passages), "\n".join(variant))
        for name, variant in variants.items()
    ]
    fingerprints_df = create_small_df(
        spark, rows, "name string, a string, b string"
    ).withColumns({side: fingerprint(F.col(side)) for side in "ab"})
    similarity = dict(
        fingerprints_df.select(
            "name", fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    )
    assert (
        1
        == similarity["equal"]
        > similarity["touched"]
        > 0.8
        > 0.5
        > similarity["halved"]
        > 0.15
    )
    assert 0.3 < similarity["doubled"] < 0.7
    assert similarity["reversed"] < 0.4 and similarity["unrelated"] == 0

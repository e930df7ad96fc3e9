"""Locality-sensitive document fingerprints for edit distance, as Spark expressions.

This is Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance", 2019). Every k-mer of words is paired with its occurrence number, so repeats count.
Each of several random permutations selects its smallest few k-mers, which are hashed together in
text order. Two texts match on a tuple only if they share those k-mers in the same order.

The permutations are rotations of one hash ring. The smallest k-mers under a rotation are those
that follow its anchor, so a single sort covers all permutations.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.llm.corpus import let, select_texts

KMER_WORDS = 5
TUPLE_SIZE = 2
NUM_TUPLES = 64

_TUPLE_DIGITS = 6

# A k-mer is packed into a long: its hash in the high bits, its 1-based position in the low bits.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Thai, kana and Chinese are written without spaces, so each character is treated as a word.
_UNSPACED = r"\u0e00-\u0e7f\u3040-\u9fff"
_WORD = rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]"


def fingerprint_documents(docs: DataFrame, **params: int) -> DataFrame:
    """Return each ``doc_id`` with the :func:`fingerprint` of its text."""
    return select_texts(docs).select(
        "doc_id", fingerprint(F.col("text"), **params).alias("fingerprint")
    )


def fingerprint(
    text: Column,
    kmer_words: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    tuples: int = NUM_TUPLES,
) -> Column:
    """Compute the Order MinHash signature of a whole text, with six hex digits per tuple.

    Case and whitespace type are ignored. A text with fewer than ``kmer_words`` words is a single
    k-mer, so null, empty and blank texts have the same fingerprint.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0)
    kmers = let(words, lambda tokens: _kmers(tokens, kmer_words))
    numbered = let(F.sort_array(kmers), _number_occurrences)
    return let(
        F.sort_array(numbered), lambda ring: _signature(ring, tuple_size, tuples)
    )


def fingerprint_similarity(
    left: Column, right: Column, tuple_size: int = TUPLE_SIZE
) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Both must be built with the same parameters. The result is the ``tuple_size``-th root of the
    fraction of matching tuples. For order-preserving edits it estimates the Jaccard similarity of
    the k-mers; reordered passages lower it further.
    """

    def get_tuple(signature: Column, pos: Column) -> Column:
        return F.substring(signature.cast("binary"), pos, _TUPLE_DIGITS)

    positions = F.sequence(F.lit(1), F.octet_length(left), F.lit(_TUPLE_DIGITS))
    matches = F.size(
        F.filter(positions, lambda pos: get_tuple(left, pos) == get_tuple(right, pos))
    )
    return F.pow(matches * _TUPLE_DIGITS / F.octet_length(right), 1 / tuple_size)


def _pack_kmer(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _POSITION_BITS)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)


def _kmers(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda pos: _pack_kmer(F.xxhash64(F.slice(words, pos, size)), pos)
    )


def _number_occurrences(ordered: Column) -> Column:
    """Rehash each k-mer with its occurrence number.

    In the sorted input, equal k-mers form a run in text order, so the occurrence number is the
    position within that run.
    """
    count = F.size(ordered)

    def is_boundary(i: Column) -> Column:
        return ~_kmer_hash(F.get(ordered, i)).eqNullSafe(
            _kmer_hash(F.get(ordered, i - 1))
        )

    def number_within_runs(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, count)
        runs = F.transform(
            ends, lambda end, i: F.sequence(F.lit(1), end - F.get(boundaries, i))
        )
        return F.flatten(runs)

    occurrence_numbers = let(
        F.filter(F.sequence(F.lit(0), count), is_boundary), number_within_runs
    )
    return F.zip_with(
        ordered,
        occurrence_numbers,
        lambda kmer, number: _pack_kmer(
            F.xxhash64(_kmer_hash(kmer), number), _kmer_position(kmer)
        ),
    )


def _signature(ring: Column, tuple_size: int, tuples: int) -> Column:
    anchors = F.lit(sorted(_anchor(seed) for seed in range(tuples)))

    def count_kmers_before_anchors(merged: Column) -> Column:
        return F.transform(
            anchors, lambda anchor, i: F.array_position(merged, anchor) - 1 - i
        )

    def hash_tuple(start: Column) -> Column:
        indices = F.sequence(start, start + tuple_size - 1)
        selected = F.transform(
            indices, lambda i: F.get(ring, (i % F.size(ring)).cast("int"))
        )
        by_position = F.transform(
            selected,
            lambda kmer: F.struct(_kmer_position(kmer), _kmer_hash(kmer).alias("hash")),
        )
        hashed = F.pmod(
            F.xxhash64(F.sort_array(by_position)["hash"]), F.lit(16**_TUPLE_DIGITS)
        )
        return F.lpad(F.hex(hashed), _TUPLE_DIGITS, "0")

    starts = let(F.sort_array(F.concat(ring, anchors)), count_kmers_before_anchors)
    return F.lower(F.array_join(F.transform(starts, hash_tuple), ""))


def _anchor(seed: int) -> int:
    """Return a pseudorandom ring point. Its position bits are 0, so it never equals a k-mer."""
    digest = hashlib.sha256(f"anchor {seed}".encode()).digest()
    return int.from_bytes(digest[:8], signed=True) & ~_POSITION_MASK

"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A model consists of two sorted arrays of 64-bit hashes, each with a parallel array of weights: the
discounted probability of every n-gram, and the backoff weight of every context.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_BLANK, _BEFORE_TEXT = ord(" "), 0
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_UNSEEN_CHAR_PROBABILITY = 2.0**-16
_DISCOUNTS = 0.1, 0.9


class CharNgrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    Letters are lowercased, marks are kept, and each run of other characters becomes one space.
    ``distinct`` has one row of code points per n-gram, ``codes`` maps each character of the
    concatenated texts to its row, and ``lengths`` holds the number of characters per text (0 for
    a text with no letters).
    """

    def __init__(self, texts: Sequence[str], order: int):
        prefix = " " * order
        padded = [
            f"{prefix}{text} " if any(map(str.isalpha, text)) else prefix
            for text in texts
        ]
        symbols = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        starts = np.cumsum([0, *map(len, padded[:-1])])
        symbols[starts[:, None] + np.arange(order - 1)] = _BEFORE_TEXT

        is_blank = symbols == _BLANK
        symbols = symbols[np.append(True, ~(is_blank[1:] & is_blank[:-1]))]
        windows = sliding_window_view(symbols, order)
        is_predicted = (windows[:, -1] != _BEFORE_TEXT) & (
            windows[:, -2] != _BEFORE_TEXT
        )
        positions = np.flatnonzero(is_predicted)
        starts = np.flatnonzero(symbols == _BEFORE_TEXT)[:: order - 1]
        self.lengths = np.diff(starts, append=len(symbols)) - order

        encoded = pa.array(_hash_ngrams(windows)[is_predicted]).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.intp)
        position_by_code = np.empty(len(encoded.dictionary), np.intp)
        position_by_code[self.codes] = positions
        self.distinct = windows[position_by_code]


@dataclass(frozen=True)
class CharacterModel:
    """The model for one language. Hashes of all n-gram orders are stored in the same arrays."""

    gram_hashes: np.ndarray
    gram_shares: np.ndarray
    context_hashes: np.ndarray
    context_shares: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from the counts of distinct n-grams, given as rows of code points.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        ngram_parts, context_parts = [], []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), *_DISCOUNTS)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            ngram_parts.append(
                (_hash_ngrams(ngrams), (counts - discount) / totals[context_ids])
            )
            context_parts.append(
                (contexts, discount * np.bincount(context_ids) / totals)
            )

            lower_order = np.unique_all(_hash_ngrams(ngrams[:, 1:]))
            ngrams = ngrams[lower_order.indices, 1:]
            counts = lower_order.counts
        return cls(*_sorted_by_hash(ngram_parts), *_sorted_by_hash(context_parts))


def cross_entropies(ngrams: CharNgrams, models: Sequence[CharacterModel]) -> np.ndarray:
    """Return bits per character for each text (row) and model (column); 0 if nothing is scored."""
    suffixes = [
        ngrams.distinct[:, start:]
        for start in reversed(range(ngrams.distinct.shape[1]))
    ]
    lookups = [
        (_NgramLookup(suffix), _NgramLookup(suffix[:, :-1])) for suffix in suffixes
    ]
    scored = np.flatnonzero(ngrams.lengths)
    lengths = ngrams.lengths[scored]

    entropies = np.zeros((len(ngrams.lengths), len(models)))
    for column, model in enumerate(models):
        probabilities = np.full(len(ngrams.distinct), _UNSEEN_CHAR_PROBABILITY)
        for ngram, context in lookups:
            probabilities *= context.find(
                model.context_hashes, model.context_shares, absent=1
            )
            probabilities += ngram.find(model.gram_hashes, model.gram_shares, absent=0)
        bits = (-np.log2(probabilities)).take(ngrams.codes)
        entropies[scored, column] = (
            np.add.reduceat(bits, np.cumsum(lengths) - lengths) / lengths
        )
    return entropies


class _NgramLookup:
    """N-gram hashes to look up, sorted once so that each search accesses a model in order."""

    def __init__(self, ngrams: np.ndarray):
        self._wanted, self._rows = np.unique(_hash_ngrams(ngrams), return_inverse=True)

    def find(self, hashes: np.ndarray, values: np.ndarray, absent: float) -> np.ndarray:
        indices = np.searchsorted(hashes, self._wanted).clip(max=len(hashes) - 1)
        return np.where(hashes[indices] == self._wanted, values[indices], absent)[
            self._rows
        ]


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    occurrences = np.bincount(code_points)
    translation_table = np.full(len(occurrences), _BLANK, np.uint32)
    for char in map(chr, np.flatnonzero(occurrences)):
        if unicodedata.category(char)[0] in "LM":
            translation_table[ord(char)] = ord(char.lower()[0])
    return translation_table.take(code_points)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_FACTOR
        hashes += column
    return hashes


def _sorted_by_hash(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, values = map(np.concatenate, zip(*parts))
    order = np.argsort(hashes)
    return hashes[order], values[order].astype(np.float32)

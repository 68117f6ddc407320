"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), stored in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillhouse.llm.batches import to_code_points
from tillhouse.llm.hashing import GOLDEN_RATIO_64

# The lowest order backs off to a uniform distribution over all code points.
NUM_CODE_POINTS = 0x110000
# Pads the context before the first character of a text.
START_SYMBOL = " "


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Return one hash per row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


def extract_ngrams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, and the index of the n-gram ending at each character."""
    padding = order - 1
    code_points = to_code_points(
        "".join(START_SYMBOL * padding + text for text in texts) + START_SYMBOL
    )
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    in_text = np.repeat(
        np.tile([False, True], len(texts)),
        [n for text in texts for n in (padding, len(text))],
    )
    positions = np.flatnonzero(in_text[padding:])
    codes, distinct = pd.factorize(_hash_rows(windows)[positions], size_hint=1 << 16)
    ngram_positions = np.empty(len(distinct), np.int64)
    ngram_positions[codes] = positions
    return np.ascontiguousarray(windows[ngram_positions]), codes


class _SortedLookupTable(NamedTuple):
    """Maps sorted hash keys to values using binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class SuffixIndex:
    """Index of distinct n-gram suffixes, shortest first, hashed once for reuse across models.

    Each level holds the sorted ``keys`` of its suffixes, the keys of their ``contexts``, and ``inverse`` indices
    that map each suffix of the next level (or each n-gram, at the last level) to its position in ``keys``.
    """

    def __init__(self, ngrams: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while ngrams.shape[1]:
            keys, first_idx, inverse = np.unique(
                _hash_rows(ngrams), return_index=True, return_inverse=True
            )
            self.levels.insert(0, (keys, _hash_rows(ngrams[first_idx, :-1]), inverse))
            ngrams = ngrams[first_idx, 1:]


class PrunedNgrams(NamedTuple):
    """Retained n-grams of one order. Context ``totals``, ``once`` and ``twice`` are counted before pruning."""

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int


def _discount_counts(
    keys: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
    n1: int,
    n2: int,
    full_totals: np.ndarray | None = None,
) -> tuple[_SortedLookupTable, _SortedLookupTable]:
    """Return each n-gram's discounted probability and each context's backoff weight.

    ``n1`` and ``n2`` are the numbers of n-grams seen once and twice. If ``full_totals`` gives the unpruned
    total of each n-gram's context, the backoff weight also includes the mass of all pruned n-grams.
    """
    discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
    context_keys, first_idx, context_idx = np.unique(
        contexts, return_index=True, return_inverse=True
    )
    retained_totals = np.bincount(context_idx, counts)
    totals = retained_totals if full_totals is None else full_totals[first_idx]
    discounted = (counts - discount) / totals[context_idx]
    backoff = (
        discount * np.bincount(context_idx) + (totals - retained_totals)
    ) / totals
    return _SortedLookupTable(keys, discounted.astype(np.float32)), _SortedLookupTable(
        context_keys, backoff.astype(np.float32)
    )


class KneserNeyModel:
    """A character-level language model built from the ``counts`` of at least one n-gram.

    Lower orders use continuation counts: the number of distinct preceding characters. Each order subtracts one
    discount, estimated from its n-grams seen once and twice, and redistributes that mass to the next lower order.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.orders: list[tuple[_SortedLookupTable, _SortedLookupTable]] = []
        for keys, contexts, inverse in reversed(SuffixIndex(ngrams).levels):
            order_counts = np.bincount(inverse, None if self.orders else counts)
            n1 = np.count_nonzero(order_counts == 1)
            n2 = np.count_nonzero(order_counts == 2)
            self.orders.insert(
                0, _discount_counts(keys, contexts, order_counts, n1, n2)
            )

    @classmethod
    def pruned(cls, orders: Iterable[PrunedNgrams]) -> KneserNeyModel:
        """Build a model from each order's retained n-grams, lowest order first, smoothed as in the unpruned model."""
        model = cls.__new__(cls)
        model.orders = []
        for ngrams, counts, totals, n1, n2 in orders:
            keys, first_idx = np.unique(_hash_rows(ngrams), return_index=True)
            contexts = _hash_rows(ngrams[first_idx, :-1])
            model.orders.append(
                _discount_counts(
                    keys, contexts, counts[first_idx], n1, n2, totals[first_idx]
                )
            )
        return model

    def context_free_entropy(self) -> float:
        """Return the entropy of the lowest-order (unigram) distribution, in bits per character."""
        discounted, backoff = self.orders[0]
        p_unseen = float(backoff.values[0]) / NUM_CODE_POINTS
        p_seen = discounted.values.astype(np.float64) + p_unseen
        return float(
            -(p_seen * np.log2(p_seen)).sum()
            - (NUM_CODE_POINTS - len(p_seen)) * p_unseen * np.log2(p_unseen)
        )

    def probabilities(self, suffixes: SuffixIndex) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        probs = 1 / NUM_CODE_POINTS
        for (discounted, backoff), (keys, contexts, inverse) in zip(
            self.orders, suffixes.levels, strict=True
        ):
            weight = backoff.get(contexts, 1).astype(np.float64)
            probs = (discounted.get(keys, 0) + weight * probs)[inverse]
        return probs

"""Hashed character n-grams of words, computed once for each distinct word in a batch."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    Ragged,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from footfall.llm.words import HASH_MULTIPLIER, decode_texts

# Unicode has no letters or digits at or above this code point, so the lookup tables stop here.
NUM_CODE_POINTS = 0x33500


@cache
def categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category: L for letters, M for marks."""
    return np.array(
        [unicodedata.category(chr(code))[0] for code in range(NUM_CODE_POINTS)]
    )


@cache
def _lowercase_table() -> np.ndarray:
    return np.array(
        [ord(chr(code).lower()[0]) for code in range(NUM_CODE_POINTS)], np.uint32
    )


class Subwords:
    """A batch of texts tokenized into words, which are runs of characters of the same nonzero class.

    ``char_classes`` maps each code point to its class. ``vocabulary`` holds the lowercased code
    points of each distinct word, and ``words`` holds the vocabulary indices of each text's words.
    ``starts`` and ``ends`` are the character offsets of each word within its text.
    """

    def __init__(self, texts: pa.Array, char_classes: np.ndarray):
        strings = decode_texts(texts)
        code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
        class_ids = char_classes.take(code_points, mode="clip")
        runs = run_offsets(class_ids)
        is_word = class_ids[runs[:-1]] > 0
        starts = runs[:-1][is_word]
        ends = runs[1:][is_word]
        lowercased = Ragged(
            _lowercase_table().take(code_points[class_ids > 0]),
            counts_to_offsets(ends - starts),
        )
        encoded = lowercased.to_binary().dictionary_encode()
        text_offsets = counts_to_offsets([len(string) + 1 for string in strings])
        self.vocabulary = Ragged.from_binary(encoded.dictionary, np.uint32)
        self.words = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
        )
        base_offsets = np.repeat(text_offsets[:-1], self.words.counts)
        self.starts = starts - base_offsets
        self.ends = ends - base_offsets

    def features(self, orders: Sequence[int], bits: int) -> Ragged:
        """Return ``bits``-bit hashes of each distinct word and its n-grams of the given ``orders``.

        Words are padded with a space on each side, so the n-grams distinguish prefixes and suffixes.
        """
        counts = self.vocabulary.counts + 2
        bounds = counts_to_offsets(counts)
        size = bounds[-1]
        padded = np.full(size + max(orders), ord(" "), np.uint64)
        padded[concat_ranges(bounds[:-1] + 1, counts - 2)] = self.vocabulary.values
        remaining = -concat_ranges(-counts, counts)
        table = np.full((size, len(orders) + 1), -1, np.int32)
        rolling_hash = np.zeros(size, np.uint64)
        for order in range(1, max(orders) + 1):
            rolling_hash += padded[order - 1 : order - 1 + size]
            rolling_hash *= HASH_MULTIPLIER
            if order in orders:
                hashes = (rolling_hash >> (64 - bits)).astype(np.int32)
                table[:, orders.index(order)] = np.where(remaining >= order, hashes, -1)
        positional_hashes = splitmix64(
            padded[:size] + (remaining.view(np.uint64) << 32)
        )
        table[bounds[:-1], -1] = Ragged(positional_hashes, bounds).sums() >> (64 - bits)
        feature_counts = 1 + sum(np.maximum(counts - order + 1, 0) for order in orders)
        return Ragged(
            table[table >= 0].astype(np.intp), counts_to_offsets(feature_counts)
        )

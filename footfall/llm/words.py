"""Split batches of texts into words and hash them, operating directly on UTF-8 bytes."""

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    Ragged,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The 64-bit golden ratio constant, whose multiples are evenly distributed.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty, and invalid UTF-8 bytes are replaced."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


class WordSpans:
    """Byte offsets of the words in a batch of texts. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``origins[t]`` in ``data`` and
    contains the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        raw = Ragged.from_binary(texts, np.uint8)
        self.data = np.insert(raw.values, raw.bounds[1:], ord(" "))
        self.origins = raw.bounds + np.arange(len(raw.bounds))
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)

    def spellings(self) -> pa.Array:
        """Return all words as a binary array."""
        return Ragged(
            self.data[self._inside], counts_to_offsets(self.ends - self.starts)
        ).to_binary()

    def hashes(self) -> Ragged:
        """Return 64-bit hashes of each text's words, after lowercasing ASCII letters."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        lowercased = np.append(
            self.data | (is_upper.view(np.uint8) << 5), np.zeros(8, np.uint8)
        )
        uint64_view = np.ndarray(len(self.data), "<u8", lowercased, strides=(1,))

        def hash_chunks(starts, remaining):
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return splitmix64(
                splitmix64(uint64_view[starts] << excess_bits)
                + remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return Ragged(hashes, self.bounds)


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive word hashes."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.ones(num_ngrams, np.uint64)
    for shift in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_ngrams]
    return splitmix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer words yields a single shingle of all its words, and one with no words yields none.
    """
    word_hashes = WordSpans(texts).hashes()
    counts = word_hashes.counts
    offsets = counts_to_offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes.values
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = Ragged(
        ngram_hashes(padded, width)[concat_ranges(offsets[:-1], counts)],
        counts_to_offsets(counts),
    )
    for i in range(shingles.rows):
        shingles.row(i).sort()
    unique_indices = run_offsets(shingles.values, shingles.owners)[:-1]
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )

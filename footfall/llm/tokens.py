"""Encode batches of texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import Ragged, counts_to_offsets
from footfall.llm.words import WordSpans, decode_texts

# Maximum number of words cached per worker, at about 50 bytes each. Uncached words are re-encoded.
REMEMBERED_WORDS = 1_500_000

# New words are appended as a chunk to avoid copying the cache. Above this many chunks, it is compacted.
_MAX_PARTS = 256

_WORDS_PER_CALL = 512
_PROBE = "It's  a\ttest:\n\n42 Éclairs, n'est-ce pas ? "


class CachingEncoder:
    """Produces the same ids as the tokenizer without special tokens, using a word cache for speed.

    A tokenizer that discards whitespace encodes each word independently. Most words repeat, so each
    is encoded once and then read from the cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = self._ids(_PROBE) == list(
            chain(*map(self._ids, _PROBE.split()))
        )
        self._known = self._encoded(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. A null text has no tokens."""
        if not self._is_wordwise:
            ids = [self._ids(text) for text in decode_texts(texts)]
            return Ragged(
                np.fromiter(chain(*ids), "<u4"),
                counts_to_offsets([len(row) for row in ids]),
            )
        words = WordSpans(texts)
        dict_encoded = words.spellings().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.bounds[words.bounds])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word, encoding cache misses. ``words`` must be distinct."""
        positions = pc.index_in(self._known["word"], value_set=words)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hits = positions.drop_null()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._encoded(words.take(misses))
        if 0 < len(new_entries) <= REMEMBERED_WORDS - len(self._known):
            self._known = pa.concat_tables([self._known, new_entries])
            if self._known["word"].num_chunks > _MAX_PARTS:
                self._known = self._known.combine_chunks()
        order = np.empty(len(words), np.int64)
        order[np.append(hits, misses)] = np.arange(len(words))
        ids = pa.chunked_array(
            cached_ids.chunks + new_entries["ids"].chunks, cached_ids.type
        )
        return Ragged.from_binary(ids.combine_chunks().take(order), "<u4")

    def _encoded(self, words: pa.Array) -> pa.Table:
        decoded_words = decode_texts(words)
        ids = []
        counts = []
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            batch = decoded_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        ids_per_word = Ragged(
            np.array(ids, "<u4"), counts_to_offsets(np.array(counts, np.int64))
        )
        return pa.table({"word": words, "ids": ids_per_word.to_binary()})


@lru_cache(maxsize=1)
def encoder(definition: str) -> CachingEncoder:
    """Return the encoder for a vocabulary file's contents, shared by all tasks in this process."""
    return CachingEncoder(definition)

"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages. The candidates are scored with character
n-grams, and Viterbi decoding assigns a language to each word, with a penalty for every switch.
Inference needs no shuffle, and the model size is independent of the corpus size.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, counts_to_offsets, concat_ranges, run_offsets
from footfall.llm.subwords import Subwords, categories
from footfall.llm.tasks import BATCH_BYTES, Columns, map_batches, with_text_columns

UNDETERMINED = "und"

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3347F)],
}

# Script id 0 is for word separators, and 1 is for any script not in SCRIPT_RANGES.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# Each language adds one megabyte to the model, which is shipped to every task.
MAX_LANGUAGES = 512
_ORDERS, _BITS = (1, 2, 3, 4), 18

# Minimum fraction of a language's words in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.01

# Interpolation weight of the cross-language average in each language's n-gram distribution.
_SMOOTHING = 0.02

# Word score floors, in nats, for languages that do and do not use the word's script.
_UNLIKELY, _RULED_OUT = -10.0, -1e4

_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-odds ``weights`` of hashed n-grams and a mask of the ``scripts`` used."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, subwords: Subwords) -> np.ndarray:
        """Return a language-by-word score matrix, shifted so each distinct word's maximum is 0.

        An extra row represents an unknown language, covering the scripts no trained language uses.
        """
        allowed = self.scripts[:, _word_scripts(subwords)]
        allowed = np.vstack([allowed, ~allowed.any(axis=0)])
        features = subwords.features(_ORDERS, _BITS)
        scores = np.zeros(allowed.shape, np.float32)
        for language in np.flatnonzero(allowed[:-1].any(axis=1)):
            ngram_weights = self.weights[language].take(features.values)
            scores[language] = Ragged(ngram_weights, features.bounds).sums() / len(
                _ORDERS
            )
        scores -= np.where(allowed, scores, -np.inf).max(axis=0)
        return np.where(allowed, np.maximum(scores, _UNLIKELY), _RULED_OUT)


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no words.

    Languages with more than ``docs_per_language`` rows are downsampled to roughly that many by
    hashing ``doc_id``. N-grams are counted in Spark, and only the totals are collected.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    bucket = F.pmod(
        F.xxhash64("doc_id"), count_by_lang.cast("map<string,bigint>")[F.col("lang")]
    )
    sample = labelled.filter(bucket < docs_per_language).select(
        "lang", F.col("text").cast("string")
    )
    batch_counts = map_batches(
        sample, _count_features, "lang string, feature int, count bigint"
    )
    totals = (
        batch_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), (1 << _BITS) + _NUM_SCRIPTS), np.float32)
    lang_idx = pc.index_in(totals["lang"], value_set=languages).to_numpy()
    counts[lang_idx, totals["feature"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [-_NUM_SCRIPTS])
    )
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1)
    odds = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    weights = np.log((1 - _SMOOTHING) * odds + _SMOOTHING)
    return LanguageModel(
        languages.to_pylist(), weights, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score``, replacing any existing columns of those names.

    Each span has ``start`` and ``end`` character offsets and a ``lang``, which is ``und`` if no
    trained language uses its script. ``lang_pred`` is the trained language with the most letters,
    weighted by the confidence of each span's label. ``score`` is that weighted count as a fraction
    of all letters, so it is low for short, mixed or unknown-language text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is empty. Ties go to the language that sorts first. Rows are processed independently.
    """
    labels = pa.array([*model.languages, UNDETERMINED])
    unknown_idx = len(model.languages)

    def predict_batch(texts: pa.Array) -> Columns:
        subwords = Subwords(texts, _script_table())
        words = subwords.words
        vocabulary = subwords.vocabulary
        scores = model.word_scores(subwords)
        path = viterbi_decode(scores, words, switch_penalty)
        text_idx = words.owners

        spans = run_offsets(path, text_idx)
        span_text_idx = text_idx[spans[:-1]]
        span_languages = path[spans[:-1]]
        span_scores = np.stack(
            [Ragged(row[words.values], spans).sums(np.float64) for row in scores]
        )
        odds = np.exp(span_scores - span_scores.max(axis=0))
        confidence = odds[span_languages, np.arange(len(span_text_idx))] / odds.sum(
            axis=0
        )
        word_letters = Ragged(
            _letter_table()[vocabulary.values], vocabulary.bounds
        ).sums(np.int64)
        span_letters = Ragged(word_letters[words.values], spans).sums()

        weighted_counts = np.zeros((len(texts), len(labels)))
        np.add.at(
            weighted_counts, (span_text_idx, span_languages), span_letters * confidence
        )
        weighted_counts[:, unknown_idx] = 0
        total_letters = np.bincount(span_text_idx, span_letters, len(texts))
        fields = [
            subwords.starts[spans[:-1]],
            subwords.ends[spans[1:] - 1],
            labels.take(span_languages),
        ]
        return {
            "lang_pred": labels.take(
                np.where(total_letters > 0, weighted_counts.argmax(axis=1), unknown_idx)
            ),
            "score": weighted_counts.max(axis=1) / np.maximum(total_letters, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(spans, words.bounds),
                pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
            ),
        }

    # The score matrix grows with the number of languages, so scale the batch size down to match.
    return with_text_columns(
        docs,
        text,
        predict_batch,
        _RESULT_SCHEMA,
        16 * BATCH_BYTES // (15 + len(labels)),
    )


def viterbi_decode(scores: np.ndarray, words: Ragged, penalty: float) -> np.ndarray:
    """Return each word's row of ``scores``, maximizing its text's total minus switch penalties.

    ``words`` holds column indices into ``scores``. Decoding is vectorized across texts, one word
    position per step. Texts are sorted longest first, so the active ones always form a prefix.
    """
    longest_first = np.argsort(-words.counts)
    active_counts = (words.rows - np.cumsum(np.bincount(words.counts)))[:-1]
    steps = Ragged(concat_ranges(0, active_counts), counts_to_offsets(active_counts))
    positions = words.bounds[longest_first][steps.values] + steps.owners
    path_scores = scores.take(words.values[positions], axis=1)
    starts = steps.bounds.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(starts, starts[1:], starts[2:])
    ]
    for prev, curr in transitions:
        prev_scores = path_scores[:, prev]
        path_scores[:, curr] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    path = path_scores.argmax(axis=0)
    columns = np.arange(len(positions))
    keep_state = path_scores >= path_scores.max(axis=0) - penalty
    for prev, curr in reversed(transitions):
        np.copyto(path[prev], path[curr], where=keep_state[path[curr], columns[prev]])
    ordered_path = np.empty_like(path)
    ordered_path[positions] = path
    return ordered_path


@cache
def _letter_table() -> np.ndarray:
    return categories() == "L"


@cache
def _script_table() -> np.ndarray:
    scripts = np.ones(len(categories()), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    return scripts * np.isin(categories(), ["L", "M"])


def _word_scripts(subwords: Subwords) -> np.ndarray:
    vocabulary = subwords.vocabulary
    return _script_table()[vocabulary.values[vocabulary.bounds[:-1]]]


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count n-grams and words per script for each language. Script features follow the n-grams."""
    languages = batch["lang"].unique()
    features = []
    counts = []
    for language in languages:
        subwords = Subwords(
            batch["text"].filter(pc.equal(batch["lang"], language)), _script_table()
        )
        word_counts = np.bincount(subwords.words.values)
        ngrams = subwords.features(_ORDERS, _BITS)
        ngram_counts = np.bincount(
            ngrams.values, np.repeat(word_counts, ngrams.counts), 1 << _BITS
        )
        totals = np.append(
            ngram_counts,
            np.bincount(_word_scripts(subwords), word_counts, _NUM_SCRIPTS),
        )
        features.append(np.flatnonzero(totals))
        counts.append(totals[features[-1]])
    return {
        "lang": languages.take(
            np.repeat(np.arange(len(languages)), list(map(len, features)))
        ),
        "feature": np.concatenate(features),
        "count": np.concatenate(counts),
    }

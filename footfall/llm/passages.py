"""Remove exact and near-duplicate passages across documents.

1. Sample seeds from each document and join each seed only to its first occurrence. A passage
   shared by a million documents then needs a million alignments instead of a quadratic number.
2. Join each document to the ranges of earlier documents that its seeds point to, then chain and
   align the matches (see :mod:`footfall.llm.chaining`).
3. Two documents may share a passage that is only partly present in the first document containing
   its seeds. To catch these, *windows* of minimum passage length that contain a seed but matched
   no source are joined by hash.
4. The steps above find most duplicates cheaply. For the remaining words, every n-gram is a seed
   and is compared with all earlier documents containing it (see :mod:`footfall.llm.seed_pairs`).
   One shared seed is enough for two documents to be aligned as in step 2.
5. For hot seeds that still have many sources, align only the sources that can remove additional
   words (see :mod:`footfall.llm.crowds`).

Most steps join the texts on ``doc_id``. The texts are materialized once, bucketed by that key, so
that only the intermediate results are shuffled for those joins.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, concat_ranges
from footfall.llm.chaining import align_passages, find_exact_matches
from footfall.llm.crowds import find_hot_seed_passages
from footfall.llm.seed_pairs import SharedSeeds, find_seed_pairs, find_shared_seeds
from footfall.llm.shared_keys import find_duplicate_keys
from footfall.llm.surroundings import MatchConfig
from footfall.llm.tasks import (
    Columns,
    select_texts_with_id,
    map_batches,
    saved,
    shuffle_files_freed,
)
from footfall.llm.words import WordSpans, ngram_hashes
from footfall.operators.shuffles import shuffled_once, skew_join
from footfall.storage.scratch import distilled, materialize_bucketed

# Source context to fetch on each side of the seeds, as a multiple of the minimum passage length.
_CONTEXT_FACTOR = 3

# Seeds whose target-to-source offsets fall in the same band of this width share a source range.
_BAND_WORDS = 2048

_PASSAGE_TYPE = (
    "struct<start:int, end:int, source_id:bigint, source_start:int, source_end:int, "
    "identity:double>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8, seed_words: int = 8
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity``
    match the source unedited. All exact duplicates are found. A near duplicate is aligned if it
    shares ``seed_words`` consecutive words with any earlier document, and extends as far as its
    matches offset its edit penalties. Word comparison is case-insensitive for ASCII letters only.
    The result has one row per row of ``docs``: ``doc_id``, the remaining ``text``,
    ``removed_words``, and ``passages``, each with its ``source_id``, its ``identity`` and its word
    offsets in both original texts.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows with
    the same ID are assumed to have the same text and get the same removals. Rows with a null
    ``doc_id`` are dropped, and other columns are ignored.
    """
    if min_words < 2 * seed_words:
        raise ValueError("a passage must be at least twice as long as a seed")
    texts = select_texts_with_id(docs)
    rules = MatchConfig(min_words, min_identity, seed_words)
    with shuffle_files_freed(docs.sparkSession):
        # Run the largest shuffle first so its files are freed before the texts are materialized.
        seeds = find_shared_seeds(texts, rules)
        stored = materialize_bucketed(texts, "doc_id")
        passages = _find_all_passages(texts, stored, seeds, rules)
    schema = f"doc_id bigint, text string, removed_words bigint, passages array<{_PASSAGE_TYPE}>"
    return map_batches(
        stored.join(passages, "doc_id", "left"), _remove_passages_batch, schema
    )


@distilled
def _find_all_passages(
    texts: DataFrame, stored: DataFrame, seeds: SharedSeeds, rules: MatchConfig
) -> DataFrame:
    """Find each document's ``passages``, first from sampled seeds and then from all other seeds."""
    min_words, min_identity, seed_words = rules
    context = _CONTEXT_FACTOR * min_words
    # Seeds sampled at text boundaries depend on adjacent rows, so read the texts in input order.
    sampled_ranges = _sample_source_ranges(texts, min_words, seed_words)
    initial_passages = saved(
        _align_with_sources(stored, sampled_ranges, min_words, min_identity)
    )
    removed_spans = initial_passages.selectExpr(
        "doc_id", "passages.start as starts", "passages.end as ends"
    )
    pairs, hot_seed_members = find_seed_pairs(
        stored, seeds, removed_spans, rules, context
    )
    source_ranges = _build_source_ranges(
        pairs.withColumn("width", F.lit(seed_words)), seed_words, context
    )
    hot_seed_passages = find_hot_seed_passages(stored, hot_seed_members, rules, context)
    all_passages = initial_passages.union(hot_seed_passages).union(
        _align_with_sources(stored, source_ranges, min_words, min_identity)
    )
    sorted_passages = F.array_sort(F.flatten(F.collect_list("passages"))).alias(
        "passages"
    )
    return saved(all_passages.groupBy("doc_id").agg(sorted_passages))


def _align_with_sources(
    texts: DataFrame, source_ranges: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Align each document with its ``source_ranges`` and return the shared ``passages``."""
    excerpt = F.substring(
        F.col("text").cast("binary"), F.col("origin") + 1, F.col("size")
    )
    source_struct = F.struct(
        "source_id", "seeds", "long_seeds", "skipped", excerpt.alias("stretch")
    )
    # Avoid a bucketed join here: a popular source causes skew, and a bucket can't be split.
    source_texts = texts.withColumnRenamed("doc_id", "source_id").join(
        source_ranges.select("source_id").distinct(), "source_id", "semi"
    )
    sources = (
        skew_join(source_ranges, source_texts, ["source_id"], "inner")
        .groupBy(F.col("target_id").alias("doc_id"))
        .agg(F.collect_list(source_struct).alias("sources"))
    )
    alignment_results = map_batches(
        texts.join(sources, "doc_id"),
        lambda batch: _align_batch(batch, min_words, min_identity),
        f"doc_id bigint, passage {_PASSAGE_TYPE}, window struct<hash:bigint, start:int>",
    )
    # Shuffle instead of saving a table: windows compress so well that a task would read too many to sort.
    with_shuffle_key = alignment_results.withColumn(
        "lane", F.xxhash64("doc_id", "window")
    )
    return _collect_passages(shuffled_once(with_shuffle_key, ["lane"]), min_words)


def minimizers(words: Ragged, width: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the minimizers among ``width``-word n-grams.

    A minimizer has the smallest hash of ``window`` consecutive n-grams. Texts that share
    ``width + window - 1`` consecutive words are guaranteed to share one.
    """
    hashes = ngram_hashes(words.values, width)
    num_windows = max(len(hashes) - window + 1, 0)
    window_min = hashes[:num_windows].copy()
    for shift in range(1, window):
        np.minimum(window_min, hashes[shift : shift + num_windows], out=window_min)
    is_minimizer = np.zeros(len(hashes), bool)
    for shift in range(window):
        is_minimizer[shift : shift + num_windows] |= (
            hashes[shift : shift + num_windows] == window_min
        )
    positions = _filter_within_text(words, np.flatnonzero(is_minimizer), width)
    return hashes[positions], positions


def _filter_within_text(words: Ragged, positions: np.ndarray, width: int) -> np.ndarray:
    return positions[positions + width <= words.bounds[words.locate(positions)[0] + 1]]


def _long_seed_margin(min_words: int) -> int:
    """Return how many words shorter a long seed is than the minimum passage length."""
    return min_words * 3 // 10


@distilled
def _sample_source_ranges(
    texts: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    """Return first-occurrence source ranges whose sampled seeds span enough words to fetch directly.

    Short seeds still match between edits. Long seeds identify the right source when a passage
    consists of lines that are individually common, and every window contains one.
    """
    long_seed_words = min_words - _long_seed_margin(min_words)
    context = _CONTEXT_FACTOR * min_words
    minimizer_params = [
        (seed_words, seed_words),
        (long_seed_words, _long_seed_margin(min_words) + 1),
    ]

    def sample_seeds(batch: pa.Array):
        words = WordSpans(batch)
        hashes = words.hashes()
        keys, positions = zip(
            *(minimizers(hashes, *params) for params in minimizer_params)
        )
        widths = np.repeat([seed_words, long_seed_words], list(map(len, keys)))
        positions = np.concatenate(positions)
        rows, offsets = hashes.locate(positions)
        starts = words.starts[positions - np.minimum(offsets, context)]
        ends = words.ends[
            np.minimum(positions + widths + context, words.bounds[rows + 1]) - 1
        ]
        payload = [
            offsets,
            widths,
            starts - words.origins[rows],
            ends - words.origins[rows],
        ]
        return np.concatenate(keys), rows, payload

    word = F.col("word")
    first_word = F.col("first_word")
    is_long = F.col("width") == long_seed_words
    pairs = (
        find_duplicate_keys(
            texts, sample_seeds, ["word", "width", "from_byte", "to_byte"]
        )
        .filter(
            (F.col("doc_id") != F.col("first_doc_id"))
            | (is_long & (word != first_word))
        )
        .selectExpr(
            *[
                "doc_id",
                "word",
                "width",
                "first_doc_id as source_id",
                "first_word as source_word",
            ],
            *["first_from_byte as from_byte", "first_to_byte as to_byte"],
        )
    )
    return saved(
        _build_source_ranges(pairs, seed_words, context).filter(
            2 * F.col("reach") >= min_words
        )
    )


def _build_source_ranges(pairs: DataFrame, seed_words: int, context: int) -> DataFrame:
    """Group seed pairs into the source byte ranges to fetch for each document, with their seeds."""
    word = F.col("word")
    source_word = F.col("source_word")
    width = F.col("width")
    band = F.round((word - source_word) / _BAND_WORDS).alias("band")
    return pairs.groupBy(F.col("doc_id").alias("target_id"), "source_id", band).agg(
        F.collect_set(F.shiftleft(word, 32) + source_word).alias("seeds"),
        F.collect_set(F.when(width > seed_words, word)).alias("long_seeds"),
        (F.max(word + width) - F.min(word)).alias("reach"),
        F.min("from_byte").alias("origin"),
        (F.max("to_byte") - F.min("from_byte")).alias("size"),
        F.greatest(F.min(source_word) - context, F.lit(0)).alias("skipped"),
    )


def _align_batch(batch: pa.RecordBatch, min_words: int, min_identity: float) -> Columns:
    """Align texts with their ``sources``, emitting a row per shared passage and unmatched window."""
    sources = batch["sources"].flatten()
    doc_ids = batch["doc_id"].to_numpy()
    texts = WordSpans(batch["text"]).hashes()
    excerpts = WordSpans(sources.field("stretch")).hashes()
    seeds, long_seeds = (
        Ragged.from_lists(sources.field(n)) for n in ("seeds", "long_seeds")
    )
    source_ids, source_offsets = (
        sources.field(name).to_numpy() for name in ("source_id", "skipped")
    )
    target_rows = np.repeat(
        np.arange(len(batch)), batch["sources"].value_lengths().to_numpy()
    )

    is_unmatched = _long_seed_window_mask(
        texts, target_rows[long_seeds.owners], long_seeds.values, min_words
    )
    passage_doc_ids, passages = [], []
    for i in np.flatnonzero(source_ids != doc_ids[target_rows]):
        row = target_rows[i]
        offset = int(source_offsets[i])
        packed_seeds = np.sort(seeds.row(i))
        text = texts.row(row)
        source = excerpts.row(i)
        text_start = texts.bounds[row]
        pairs = np.column_stack(
            [packed_seeds >> 32, (packed_seeds & 0xFFFFFFFF) - offset]
        )
        matches = find_exact_matches(text, source, pairs)
        for match in matches:
            is_unmatched[
                text_start
                + match.start : text_start
                + max(match.end - min_words + 1, 0)
            ] = False
        for passage in align_passages(text, source, matches, min_words, min_identity):
            source_span = (
                source_ids[i],
                passage.source_start + offset,
                passage.source_end + offset,
            )
            passages.append(
                (passage.start, passage.end, *source_span, passage.identity)
            )
            passage_doc_ids.append(doc_ids[row])

    # In repetitive text, an unmatched window may still occur in a source on a different diagonal.
    positions = np.flatnonzero(is_unmatched)
    source_hashes = ngram_hashes(excerpts.values, min_words)
    hashes = ngram_hashes(texts.values, min_words)[positions]
    source_hits = (
        pc.indices_nonzero(pc.is_in(source_hashes, pa.array(hashes)))
        .to_numpy()
        .view(np.int64)
    )
    source_hits = _filter_within_text(excerpts, source_hits, min_words)
    sorted_hits = source_hits[
        np.argsort(source_ids[excerpts.locate(source_hits)[0]], kind="stable")
    ]
    source_hits = sorted_hits[
        np.unique(source_hashes[sorted_hits], return_index=True)[1]
    ]
    (rows, starts), (hit_rows, hit_starts) = texts.locate(positions), excerpts.locate(
        source_hits
    )
    window_hashes = np.append(hashes, source_hashes[source_hits]).view(np.int64)
    window_starts = np.append(starts, hit_starts + source_offsets[hit_rows])
    windows = pa.StructArray.from_arrays(
        [window_hashes, window_starts], ["hash", "start"]
    )
    return {
        "doc_id": np.concatenate(
            [np.array(passage_doc_ids, np.int64), doc_ids[rows], source_ids[hit_rows]]
        ),
        "passage": passages + [None] * len(windows),
        "window": pa.concat_arrays([pa.nulls(len(passages), windows.type), windows]),
    }


def _long_seed_window_mask(
    texts: Ragged, rows: np.ndarray, seeds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the word positions that start a window containing one of the long ``seeds``."""
    first = np.maximum(seeds - _long_seed_margin(width), 0)
    last = np.minimum(seeds, texts.counts[rows] - width)
    contains_seed = np.zeros(len(texts.values), bool)
    contains_seed[
        concat_ranges(texts.bounds[rows] + first, np.maximum(last - first + 1, 0))
    ] = True
    return contains_seed


def _collect_passages(alignment_results: DataFrame, min_words: int) -> DataFrame:
    """Collect each document's aligned ``passages`` and unmatched windows seen in earlier documents."""
    windows = alignment_results.filter(F.col("window").isNotNull()).select(
        "doc_id", "window.*"
    )
    first = F.min(F.struct("doc_id", "start")).alias("first")
    first_occurrences = windows.groupBy("hash").agg(
        first, F.max("doc_id").alias("last_id")
    )
    start = F.col("start")
    source_start = F.col("first.start")
    span_cols = [
        start,
        start + min_words,
        "first.doc_id",
        source_start,
        source_start + min_words,
    ]
    duplicate_windows = (
        skew_join(
            windows,
            first_occurrences.filter("first.doc_id < last_id"),
            ["hash"],
            "inner",
        )
        .filter("first.doc_id < doc_id")
        .select("doc_id", F.struct(*span_cols, F.lit(1.0)).cast(_PASSAGE_TYPE))
    )
    aligned = alignment_results.filter(F.col("passage").isNotNull()).select(
        "doc_id", "passage"
    )
    sorted_passages = F.array_sort(F.collect_set("passage")).alias("passages")
    return aligned.union(duplicate_windows).groupBy("doc_id").agg(sorted_passages)


def _remove_passages_batch(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"]
    has_passages = batch["passages"].is_valid()
    words = WordSpans(texts.filter(has_passages))
    candidates = batch["passages"].drop_null().to_pylist()
    cleaned_texts = []
    removed_words = np.zeros(len(batch), np.int64)
    passages = [[] for _ in range(len(batch))]
    for i, row in enumerate(pc.indices_nonzero(has_passages).to_pylist()):
        text_start = words.origins[i]
        text_end = words.origins[i + 1] - 1
        starts = (
            np.append(words.starts[slice(*words.bounds[i : i + 2])], text_end)
            - text_start
        )
        passages[row] = _maximal_passages(
            [p for p in candidates[i] if p["end"] < len(starts)]
        )
        keep_mask = np.ones(text_end - text_start, bool)
        prev_end = 0
        for passage in passages[row]:
            keep_mask[starts[passage["start"]] : starts[passage["end"]]] = False
            removed_words[row] += passage["end"] - max(passage["start"], prev_end)
            prev_end = passage["end"]
        cleaned_texts.append(
            words.data[text_start:text_end][keep_mask]
            .tobytes()
            .decode(errors="replace")
        )
    return {
        "doc_id": batch["doc_id"],
        "text": pc.replace_with_mask(
            texts, has_passages, pa.array(cleaned_texts, texts.type)
        ),
        "removed_words": removed_words,
        "passages": passages,
    }


def _maximal_passages(passages: list[dict]) -> list[dict]:
    """Sort passages, drop those contained in another, and merge windows of the same exact match."""

    def can_merge(previous: dict, current: dict) -> bool:
        diagonals = {
            (p["source_id"], p["end"] - p["source_end"]) for p in (previous, current)
        }
        both_exact = previous["identity"] == current["identity"] == 1
        return (
            both_exact and len(diagonals) == 1 and current["start"] <= previous["end"]
        )

    sorted_passages = sorted(
        passages, key=lambda passage: (passage["start"], -passage["end"])
    )
    merged = sorted_passages[:1]
    for passage in sorted_passages[1:]:
        if passage["end"] <= merged[-1]["end"]:
            continue
        if can_merge(merged[-1], passage):
            merged[-1].update(end=passage["end"], source_end=passage["source_end"])
        else:
            merged.append(passage)
    return merged

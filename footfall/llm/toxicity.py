"""A bag-of-subwords toxicity classifier.

Words and their character n-grams are hashed to embeddings, which are averaged and fed to a linear
softmax (Joulin et al., "Bag of tricks for efficient text classification", 2017). A misspelled
insult shares most of its n-grams, and so most of its vector, with the spelling seen in training.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Ragged, counts_to_offsets
from footfall.llm.subwords import Subwords, categories
from footfall.llm.tasks import (
    Columns,
    select_texts_with_id,
    map_batches,
    map_groups,
    with_text_columns,
)
from footfall.operators.shuffles import spread

_ORDERS, _BITS, _DIMENSIONS = (3, 4, 5, 6), 20, 8

# Every bag is padded with this many zero vectors, so a few letters can't dominate a short text.
_NEUTRAL_SUBWORDS = 200

# Adagrad learning rates. A subword is about a thousandth of a bag, so embeddings need a high rate.
_EMBEDDING_STEP = 300.0
_OUTPUT_STEP = 0.05
_BIAS_STEP = 0.5

# The pseudocount that smooths a subword's document frequency in each class, the log-ratio of the two
# frequencies at which it gets the full learning rate, and the exponent that shrinks the rate below that.
_PRIOR_DOCUMENTS = 30
_TELLING_RATIO = 1.5
_SHRINKAGE = 5


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding per hashed subword, and the ``output`` weights and ``bias`` of both classes."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 2_500, epochs: int = 5
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The ``examples_per_class`` ids with the smallest hashes are sampled from each class. Spark builds
    their subword bags, and a single task fits the model on this bounded sample. An id with several
    labels counts once, and is toxic if any label is. If either class has no examples, all texts get
    the same score.
    """
    texts = select_texts_with_id(docs)
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    clean, toxic = (
        doc_labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    sample = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    examples = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def fit_model(bags: pa.RecordBatch) -> Columns:
        subwords = Ragged.from_binary(bags["subwords"], np.int32)
        weights = Ragged.from_binary(bags["shares"], np.float32)
        order = np.argsort(bags["doc_id"].to_numpy())
        sorted_bags = [(subwords.row(i), weights.row(i)) for i in order]
        model = fit(sorted_bags, bags["toxic"].to_numpy()[order], epochs)
        return {name: [array.tobytes()] for name, array in vars(model).items()}

    schema = "doc_id bigint, toxic int, subwords binary, shares binary"
    bags = map_batches(
        spread(examples, "doc_id"), _build_subword_bags, schema
    ).repartition(1)
    schema = "embeddings binary, output binary, bias binary"
    model_table = map_groups(
        bags.withColumn("all", F.lit(0)), "all", fit_model, schema
    ).toArrow()
    if not len(model_table):
        return fit([], np.zeros(0, int), epochs)
    embeddings, output, bias = (
        np.frombuffer(column[0].as_py(), np.float32) for column in model_table.columns
    )
    return ToxicityModel(
        embeddings.reshape(-1, _DIMENSIONS), output.reshape(-1, 2), bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, the probability that the text as a whole is toxic.

    A text that is null or has no words gets the score of an empty bag. Rows are scored
    independently. The output layer is linear, so tasks need only one weight per subword.
    """
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> Columns:
        subwords = Subwords(texts, _word_character_table())
        features = subwords.features(_ORDERS, _BITS)
        words = subwords.words
        word_log_odds = Ragged(log_odds.take(features.values), features.bounds).sums(
            np.float64
        )
        totals, bag_sizes = (
            Ragged(x[words.values], words.bounds).sums()
            for x in (word_log_odds, features.counts)
        )
        return {
            "score": (
                1 + np.tanh((totals / (bag_sizes + _NEUTRAL_SUBWORDS) + bias) / 2)
            )
            / 2
        }

    return with_text_columns(docs, text_col, score_batch, "score double")


def fit(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with Adagrad on a class-balanced loss.

    Each bag is a tuple of its distinct subwords and their normalized frequencies.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels, minlength=2)
    embeddings = np.zeros((1 << _BITS, _DIMENSIONS), np.float32)
    output = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, 2)).astype(np.float32)
    if not class_counts.all():
        return ToxicityModel(
            embeddings, output, np.log(class_counts + [1, 0.5], dtype=np.float32)
        )

    bias = np.zeros(2, np.float32)
    learning_rates = _EMBEDDING_STEP * _subword_relevance(bags, labels)
    embedding_accum = np.full(1 << _BITS, 1e-20, np.float32)
    output_accum = 1e-12
    bias_accum = 1e-12
    for i in np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)]):
        (subwords, weights), label = bags[i], labels[i]
        vectors = embeddings.take(subwords, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        if abs(error[label]) < 1e-3:
            continue
        error *= len(bags) / (2 * class_counts[label])
        hidden_gradient = output @ error
        output_gradient = np.outer(hidden, error)
        updated_accum = embedding_accum[subwords] + weights**2 * (
            hidden_gradient @ hidden_gradient
        )
        embedding_accum[subwords] = updated_accum
        output_accum += np.square(output_gradient).sum()
        bias_accum += error @ error
        step_sizes = learning_rates[subwords] * weights / np.sqrt(updated_accum)
        embeddings[subwords] = vectors - np.outer(step_sizes, hidden_gradient)
        output -= _OUTPUT_STEP * output_gradient / np.sqrt(output_accum)
        bias -= _BIAS_STEP * error / np.sqrt(bias_accum)
    return ToxicityModel(embeddings, output, bias)


def _subword_relevance(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Score each subword from 0 to 1 by how much more frequent it is in one class than the other.

    Learning rates are scaled by this score. Otherwise the model would overfit to the thousands of
    harmless subwords in each toxic example before learning anything from its few insults.
    """
    doc_freqs = np.zeros((2, 1 << _BITS), np.float32)
    for (subwords, _), label in zip(bags, labels):
        doc_freqs[label, subwords] += 1
    class_totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    clean_freq, toxic_freq = (
        doc_freqs * (class_totals.sum() / class_totals) + _PRIOR_DOCUMENTS
    )
    return (
        np.minimum(np.abs(np.log(toxic_freq / clean_freq)) / _TELLING_RATIO, 1)
        ** _SHRINKAGE
    )


@cache
def _word_character_table() -> np.ndarray:
    return np.isin(categories(), ["L", "M", "N"]).view(np.uint8)


def _build_subword_bags(examples: pa.RecordBatch) -> Columns:
    subwords = Subwords(examples["text"], _word_character_table())
    features = subwords.features(_ORDERS, _BITS)
    doc_features = (
        features.take(subwords.words.row(i)).values for i in range(len(examples))
    )
    distinct_ids, counts = zip(
        *(np.unique(ids, return_counts=True) for ids in doc_features)
    )
    weights = [count / (count.sum() + _NEUTRAL_SUBWORDS) for count in counts]
    offsets = counts_to_offsets(list(map(len, distinct_ids)))
    return {
        "doc_id": examples["doc_id"],
        "toxic": examples["toxic"],
        "subwords": Ragged(
            np.concatenate(distinct_ids).astype(np.int32), offsets
        ).to_binary(),
        "shares": Ragged(
            np.concatenate(weights).astype(np.float32), offsets
        ).to_binary(),
    }

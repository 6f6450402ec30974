"""Queries that run the corpus operators on full tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import mixing
from footfall.llm.embedding_dedup import embedding_components
from footfall.llm.html_text import extract_text
from footfall.llm.jaccard import jaccard_components
from footfall.llm.languages import identify_languages, train_language_model
from footfall.llm.packing import pack_documents
from footfall.llm.passages import remove_repeated_passages
from footfall.llm.pseudonyms import pseudonymize
from footfall.llm.settings import (
    END_ID,
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    get_tokenizer_path,
)
from footfall.llm.tables import read_table
from footfall.llm.top_k import exact_top_k, quantize
from footfall.llm.toxicity import score_toxicity, train_toxicity_model
from footfall.storage.scratch import materialize


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.9 on 3-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to the data mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    weighted_sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(doc_sizes, "size"), SOURCE_WEIGHTS
    )
    copy_counts = mixing.with_copy_counts(
        doc_sizes, mixing.build_mixing_plan(weighted_sources)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII (personal numbers, dates and addresses) in each document with pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages")).drop("html")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token IDs of each document's chunks into cost-balanced sequences of 4,096 tokens."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(), END_ID
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds

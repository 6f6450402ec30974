"""Process raw documents into packed training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema, including extra columns. Rows with nulls pass through unless
a stage documents otherwise, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import mixing
from footfall.llm.jaccard import drop_near_duplicates
from footfall.llm.languages import identify_languages, train_language_model
from footfall.llm.packing import pack_documents
from footfall.llm.pseudonyms import pseudonymize
from footfall.llm.settings import (
    END_ID,
    SOURCE_WEIGHTS,
    get_pseudonym_key,
    get_tokenizer_path,
)
from footfall.llm.tables import read_table
from footfall.llm.tasks import free_shuffle_files
from footfall.storage import folders
from footfall.storage.scratch import make_scratch_path

# Minimum fraction of a text that must be in a single known language. Bilingual text always passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or score too low for every language labeled in ``lang``.

    With no labels there is nothing to score against, so any document containing a word is kept.
    """
    model = train_language_model(docs)
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    keep_condition = (
        F.col("score") >= MIN_LANGUAGE_SCORE if model.languages else F.size("spans") > 0
    )
    return scored.filter(keep_condition).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's smallest id.

    Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the documents that changed."""
    nested = docs.select("text", F.struct("*").alias("row"))
    n_chars = F.when(F.col("n_pseudonyms") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        pseudonymize(nested, get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Copies keep the same id."""
    sizes = mixing.compute_source_sizes(docs, mixing.word_count("text"))
    return mixing.resample_documents(
        docs,
        mixing.build_mixing_plan(mixing.with_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their positions in 4,096-token sequences."""
    return pack_documents(docs, get_tokenizer_path(), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_dedup", keep_one_of_each),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under its name.

    A stage's directory is published only when complete, so rerunning with the same ``output``
    resumes after the last completed stage. ``output`` defaults to shared scratch space.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        final_path = f"{output}/{name}"
        staging_path = folders.make_unique_path(output, "_staged-")
        if not folders.exists(spark, final_path):
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            folders.publish(spark, staging_path, final_path)
            free_shuffle_files(spark)
        docs = spark.read.parquet(final_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("output", help="the folder for the results of the stages")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus").getOrCreate(),
        options.data_dir,
        options.output,
    )

"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but the last preserve
the input columns, regardless of their names, and process full texts of any length. Rows without an id or a language
are evaluated on their text like any other row. Duplicate rows get the same result in both filters and are
deduplicated in the third stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quotemill.llm import language, near_duplicates, packing, queries, repeats, toxicity
from quotemill.plans.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null texts and texts without letters."""
    return language.filter_by_language(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 bytes or more that occur earlier, and recompute ``n_chars``. No document is dropped."""
    return repeats.deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the padded training sequences, each with the ids of its documents."""
    return packing.assemble_sequences(
        queries.tokenize_and_pack(docs),
        queries.SEQUENCE_TOKENS,
        pad_id=queries.EOS_TOKEN_ID,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = STAGES
    for _, transform in filter_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)

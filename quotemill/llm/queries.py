"""Predefined corpus queries. Each takes a session and a directory of input tables stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding). Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from quotemill.llm import (
    bpe,
    language,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    sharding,
    toxicity,
    urls,
)
from quotemill.sources.datasets import table_location

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
NUM_SHARDS = 16

URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_location(spark, data_dir, name))


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(tokenizer_dir, name))


def held_out() -> Column:
    """Flag the 25% of documents held out from model training. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents in the training split."""
    return toxicity.fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit language prototypes on the training split."""
    return language.fit_languages(docs.filter(~held_out()))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the token chunks into training sequences."""
    return packing.pack(
        bpe.encode(docs, get_vocabulary_path("word_bpe_49k.json", tokenizer_dir)),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 0.85 on five-word shingles) and flag the documents to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, near_duplicates.SimilarityConfig(threshold=0.85)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its tokens."""
    return tokenize_and_pack(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 100+ bytes, with a digest of the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one changes the assignments."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents show how well the model performs on unseen text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return language.identify_languages(docs, train_language_model(docs)).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        embeddings.filter("vec_id % 20 = 0"), neighbours.build_index(embeddings), 20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    ).selectExpr(
        "doc_id",
        f"length(ids) DIV {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    return urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "array_join(terms, ' ') AS terms",
        "weight",
    )

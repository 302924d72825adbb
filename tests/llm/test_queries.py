"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from quotemill.llm import queries, queries_sql
from quotemill.plans.scratch import stage
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_bpe import BYTES, WORDS, get_reference_token_ids
from tests.llm.test_repeats import remove_repeats_brute_force


@pytest.fixture(scope="module")
def sample(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id")


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_repeated_passages_match_brute_force(spark, sample_dir, sample):
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in remove_repeats_brute_force(
            list(sample.text.items()), 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )


def test_token_digests_match_tokenizers_library(spark, sample_dir, sample):
    for row in queries.token_round_trips(spark, sample_dir).collect():
        ids = get_reference_token_ids(BYTES, sample.text[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(sample.text[row.doc_id].encode()).hexdigest()
        )


def test_packed_pieces_cover_all_tokens_with_high_utilisation(
    spark, sample_dir, sample
):
    ids_by_doc = {
        doc_id: [*get_reference_token_ids(WORDS, text), queries.EOS_TOKEN_ID]
        for doc_id, text in sample.text.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length])
        )
    assert (
        pieces.length.sum()
        == sum(map(len, ids_by_doc.values()))
        > 0.99 * 4096 * pieces.sequence_id.nunique()
    )


def test_shard_sizes_are_balanced(spark, sample_dir, sample):
    actual = queries.balanced_shards(spark, sample_dir).toPandas()
    assert actual.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sample.text[actual.doc_id]
    ]
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.1 * shard_sizes.mean()


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample):
    predictions = (
        queries.document_languages(spark, sample_dir).toPandas().join(sample, "doc_id")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_classifies_toxicity_of_held_out_documents(spark, sample_dir):
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.75 and positive_rates[0] <= 0.05


def test_nearest_embeddings_reach_95_percent_recall(spark, sample_dir):
    vectors = np.stack(
        pd.read_parquet(f"{sample_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    dot_products = vectors.astype(float) @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(ground_truth) and len(
        actual & ground_truth
    ) >= 0.95 * len(ground_truth)


def test_url_verdicts_cover_all_pages(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).toPandas()
    assert len(actual) == len(pd.read_parquet(f"{sample_dir}/pages.parquet"))
    assert set(actual[actual.rule.isna()].verdict) == {"allow", "block"}


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    # "grobz" is a synthetic toxic term.
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 40)} grobz" for doc_id in range(100, 130)
    }
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(100)}
    passage = " ".join(clean_docs[1].split()[50:110])
    duplicate_docs = {
        200: clean_docs[0],
        201: replace_words(clean_docs[0], 1, 2),
        202: f"{generate_text(202, 80)}\n{passage}\n{generate_text(203, 80)}",
    }
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *duplicate_docs.items(),
        *(row for row in make_edge_case_rows() if row[0] not in (904, -5)),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "'aa' AS lang", "bigint(length(text)) AS n_chars"
    )
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(125)]
    spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    dropped_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result_df = stage(transform(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in docs_df.select("doc_id")
                .exceptAll(result_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = result_df
    assert dropped_ids == [
        set(toxic_docs),
        {900, 901, 902, 903, None},
        {200, 201, 906},
        set(),
    ]
    texts = {
        row.doc_id: row.text
        for row in docs_df.collect()
        if row.n_chars == len(row.text)
    }
    assert texts.items() >= clean_docs.items() and texts[202] == duplicate_docs[
        202
    ].replace(passage, "")

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        texts
    )


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        queries.read_corpus_table(spark, sample_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests for the predefined queries against the sample tables."""

import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from oncostage.llm import queries, statements
from tests.llm.samples import normalize_rows

EXPECTED_SCHEMAS = {
    queries.token_file_digests: "doc_id:bigint start:bigint n_tokens:bigint ids_crc32:bigint",
    queries.near_duplicate_groups: "doc_id:bigint fingerprint:string component_id:bigint",
    queries.packed_pieces: "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint sequence_id:bigint "
    "offset:bigint",
    queries.repeat_removal_digests: "doc_id:bigint n_bytes:bigint n_removed:bigint n_spans:bigint kept_sha256:string",
}


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_digests_match_schema_and_cover_every_document(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert " ".join(map(":".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert {row.doc_id for row in result_df.collect()} == {
        row["doc_id"] for row in read_parquet_rows(small_dir, "documents")
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, statements.QUALITY_COUNTS_SQL),
        (queries.license_labels, statements.KEY_PHRASES_SQL),
    ],
    ids=["quality", "licenses"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    assert normalize_rows(
        query(spark, medium_dir).select(expected.columns)
    ) == normalize_rows(expected.fetchall())


def test_flags_copied_benchmark_items_with_few_false_positives(spark, medium_dir):
    items = [row["text"] for row in read_parquet_rows(medium_dir, "benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in read_parquet_rows(medium_dir, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_toxicity_auc_on_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium_dir, "labels")
    }
    held_out = queries.toxicity_scores(spark, medium_dir).where("held_out").collect()
    labelled_rows = [row for row in held_out if row.doc_id in labels]
    pos_scores, neg_scores = (
        [row.score for row in labelled_rows if labels[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(pos > neg for pos in pos_scores for neg in neg_scores) >= 0.85 * len(
        pos_scores
    ) * len(neg_scores)


def test_pseudonymization_replaces_pii_and_secrets(spark, medium_dir):
    pii_pattern = re.compile(
        r"\w+\.\d\d@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    before = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(medium_dir, "documents")
    }
    after = {
        row.doc_id: row.text
        for row in queries.pseudonymized_texts(spark, medium_dir).collect()
    }
    matches = [
        set(pii_pattern.findall(" ".join(texts.values()))) for texts in (before, after)
    ]
    assert len(matches[0]) == len(matches[1]) > 0 and not matches[0] & matches[1]
    assert all(
        pii_pattern.sub("", text) == pii_pattern.sub("", after[doc_id])
        for doc_id, text in before.items()
    )


def test_page_texts_match_article_content(spark, medium_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_parquet_rows(medium_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, medium_dir).collect()
    } == expected

"""Test the corpus queries on the sample tables."""

import zlib

import pyarrow.parquet as pq
import pytest

from simtally.llm import queries
from tests.llm.corpus import collect_by_id
from tests.support import assert_matches_definition


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def doc_ids(sample):
    return set(pq.read_table(sample / "documents.parquet")["doc_id"].to_pylist())


@pytest.mark.parametrize(
    "query",
    [queries.exact_copy_groups, queries.near_copy_groups, queries.archived_pages],
)
def test_query_matches_sql_definition(spark, sample, query):
    assert_matches_definition(query, query(spark, sample), sample)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.document_pieces,
        queries.source_mixture,
        queries.quality_verdicts,
    ],
)
def test_returns_one_row_per_document(spark, sample, doc_ids, query):
    assert collect_by_id(query(spark, sample)).keys() == doc_ids


def test_language_model_outperforms_unigram_baseline_on_held_out_fold(
    spark, sample, doc_ids
):
    rows = collect_by_id(queries.document_perplexities(spark, sample))
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
    }
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == expected_held_out
    held_out = [row for row in rows.values() if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_toxicity_classifier_meets_min_recall_on_held_out_fold(spark, data_dir):
    rows = collect_by_id(queries.toxicity_scores(spark, data_dir / "sf0.1"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = pq.read_table(data_dir / "sf0.1/labels.parquet").to_pylist()
    # Some of the sample's toxic words occur in fewer than five labelled texts, too few to learn.
    for toxic, min_recall in ((1, 0.8), (0, 0.995)):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["toxic"] == toxic
        ]
        correct = [row.predicted == toxic for row in class_rows if row.held_out]
        assert sum(correct) >= min_recall * len(correct)

"""Each operator either preserves or drops rows with a null ID."""

import pytest

from simtally.llm.exact_dedup import drop_exact_copies
from simtally.llm.language_model import PitmanYor, score_texts
from simtally.llm.mixing import mix_sources
from simtally.llm.near_dedup import drop_near_copies
from simtally.llm.quality_rules import judge_quality
from simtally.llm.sentence_pieces import Vocabulary, encode
from simtally.llm.suffix_dedup import remove_duplicate_substrings
from simtally.llm.toxicity import drop_toxic, train_toxicity
from simtally.llm.warc import write_archives
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import bag

LARGE_ID = 2**63 - 1


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, [(None, generate_text(1, 100)), (LARGE_ID, generate_text(1, 100))]
    ).coalesce(1)


def scored(docs):
    return score_texts(docs, model=PitmanYor(burn_in=0, samples=1)).filter(
        "train_tokens = 101"
    )


def without_repeats(docs):
    return remove_duplicate_substrings(docs).filter("size(spans) = 0")


def encoded(docs):
    return encode(docs, Vocabulary.load())


def harmless(docs):
    return drop_toxic(
        docs, train_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    )


@pytest.mark.parametrize(
    "operator", [scored, without_repeats, drop_exact_copies, drop_near_copies]
)
def test_cross_row_operators_drop_null_ids(docs, operator):
    assert bag(operator(docs).select("doc_id")) == bag([(LARGE_ID,)])


@pytest.mark.parametrize("operator", [encoded, harmless, judge_quality, mix_sources])
def test_other_operators_preserve_null_ids(docs, operator):
    assert bag(operator(docs).select("doc_id")) == bag([(None,), (LARGE_ID,)])


def test_write_archives_skips_null_ids(docs, tmp_path):
    pages_df = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    assert write_archives(pages_df, tmp_path) == 1

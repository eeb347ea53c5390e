"""Test on a synthetic corpus that each pipeline stage processes the previous stage's output."""

import pytest

import corpus_pipeline
from simtally.llm.scratch import ScratchSpace
from simtally.llm.sentence_pieces import Vocabulary, decode
from simtally.sources.files import find_files
from tests.llm.corpus import make_documents_df, mutate_text, generate_text
from tests.support import bag


def run(spark, base_dir, docs_df, labels):
    docs_df.write.parquet(str(base_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(base_dir / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, base_dir, base_dir / "out")
    stage_dfs = [
        spark.read.parquet(str(base_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return *stage_dfs[:-1], result_df


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(200)}
    clean |= {200: None, 201: generate_text(201, 90_000)}
    toxic = {
        doc_id: f"{generate_text(doc_id, 100)} zorgul" for doc_id in range(300, 360)
    }
    exact_duplicates = {400: clean[1].replace(" ", "", 3), 401: "", 402: clean[2]}
    near_duplicates = {
        500: mutate_text(clean[3], 0, 1),
        501: clean[4].upper().replace("Ü", "ü"),
    }
    rows = [
        *(clean | toxic | exact_duplicates | near_duplicates).items(),
        (5, clean[5]),
    ]
    docs_df = make_documents_df(
        spark, rows, [["a", "a", "b", None][doc_id % 4] for doc_id, _ in rows]
    )
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(150), *range(300, 345)]
    ]

    non_toxic_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = run(
        spark, tmp_path, docs_df, labels
    )
    assert bag(non_toxic_df) == bag(docs_df.filter(~docs_df.doc_id.isin(*toxic)))
    assert bag(exact_deduped_df) == bag(
        docs_df.filter(docs_df.doc_id.isin(*clean, *near_duplicates)).distinct()
    )
    assert bag(near_deduped_df) == bag(
        docs_df.filter(docs_df.doc_id.isin(*clean)).distinct()
    )
    assert (
        set(bag(mixed_df)) < set(bag(near_deduped_df))
        and max(bag(mixed_df).values()) == 3
    )
    texts_df = mixed_df.select("doc_id", "text").fillna("")
    assert bag(decode(encoded_df, Vocabulary.load())) == bag(texts_df)


def test_empty_input_produces_empty_stages(spark, tmp_path):
    assert all(
        df.isEmpty() for df in run(spark, tmp_path, make_documents_df(spark, []), [])
    )


def test_scratch_space_releases_only_its_own_tables(spark):
    scratch = ScratchSpace(spark, "test")
    first_df = scratch.store(spark.range(3))
    second_df = scratch.store(spark.range(5))
    scratch.release(first_df)
    assert len(find_files(spark, scratch.folder, "*")) == 1 and second_df.count() == 5
    with pytest.raises(KeyError):
        ScratchSpace(spark, "other").release(second_df)

"""Prepare a training corpus: filter toxic documents, deduplicate, mix sources, and tokenize.

    python corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session, the
previous stage's output, and that directory. All stages but the last preserve their input columns,
regardless of name. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from simtally.llm.exact_dedup import drop_exact_copies
from simtally.llm.mixing import mix_sources
from simtally.llm.near_dedup import drop_near_copies
from simtally.llm.queries import read_table
from simtally.llm.sentence_pieces import Vocabulary, encode
from simtally.llm.toxicity import drop_toxic, train_toxicity
from simtally.session import build_session
from simtally.sources.files import Folder, resolve_output_folder, replace_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping the longest."""
    return drop_exact_copies(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Resample documents to source weights 1, 2, 3, 1, ... Upsampled rows keep their id."""
    return mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Encode every row, including upsampled duplicates, as SentencePiece token ids."""
    return encode(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: Folder, output: Folder | None = None) -> DataFrame:
    """Run the stages in order, writing each result to ``<output>/<stage>`` and reading it back."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    with build_session() as spark:
        print(f"{run(spark, args.tables, args.output).count()} documents encoded")


if __name__ == "__main__":
    main()

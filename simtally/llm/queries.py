"""Queries that run the corpus operators on a folder of tables, returning one row per input row.

The tables are ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, toxic``) and
``pages`` (``page_id, url, html``). The results are for auditing, so they contain digests instead of
full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from simtally.llm.exact_dedup import find_exact_duplicates
from simtally.llm.language_model import score_texts
from simtally.llm.mixing import compute_copy_counts, word_count
from simtally.llm.near_dedup import near_copies
from simtally.llm.odd_sketches import Similarity
from simtally.llm.quality_rules import judge_quality
from simtally.llm.sentence_pieces import Vocabulary, encode
from simtally.llm.suffix_dedup import (
    find_duplicate_word_spans,
    remove_duplicate_substrings,
)
from simtally.llm.toxicity import train_toxicity
from simtally.llm.warc import parse_page_id, read_archives, write_archives
from simtally.sources.files import Folder, materialize, resolve_output_folder
from simtally.sources.tables import get_table_path


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(get_table_path(folder, name))


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def document_perplexities(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on six of seven folds."""
    scores = score_texts(
        read_table(spark, folder, "documents"), learn=_assign_fold(7) != 2
    )
    flagged_scores = scores.withColumn("learned", ~col("learned"))
    return flagged_scores.withColumnRenamed("learned", "held_out")


def repeated_passages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return removal counts and a result digest.

    ``n_passage_words`` counts a document's words in duplicate spans of over 50 words. This includes
    spans that are retained because they are shorter than 400 bytes or differ in whitespace.
    """
    docs = read_table(spark, folder, "documents")
    spans_by_doc = find_duplicate_word_spans(docs, min_words=51).groupBy("doc_id")
    word_counts = spans_by_doc.agg(
        F.sum(col("end") - col("start")).alias("n_passage_words")
    )
    removal_stats = remove_duplicate_substrings(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return removal_stats.join(word_counts, "doc_id", "left").fillna(
        0, "n_passage_words"
    )


def near_copy_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return near_copies(
        read_table(spark, folder, "documents"), Similarity(shingle_words=4)
    )


def document_pieces(spark: SparkSession, folder: Folder) -> DataFrame:
    """Tokenize every document with the default vocabulary and check that it round-trips."""
    return encode(read_table(spark, folder, "documents"), Vocabulary.load())


def source_mixture(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the words the default mixture samples from each document, including repeats."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return compute_copy_counts(sizes, size=col("size")).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (col("document.size") * col("copies")).alias("taken"),
        "document.source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score all documents for toxicity with a model trained on four of five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    model = train_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(
    spark: SparkSession, folder: Folder, output: Folder | None = None
) -> DataFrame:
    """Write the pages to WARC archives in ``output`` and read back the record metadata."""
    archive_folder = resolve_output_folder(spark, output, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    return read_archives(spark, archive_folder, payloads=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        col("payload_sha1").alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "problem",
    )


def exact_copy_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Check every document against the base rules and its language's compression ratio bands."""
    results = judge_quality(read_table(spark, folder, "documents"), peers="lang")
    leading_cols = [
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)

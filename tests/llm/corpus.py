"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

# Column names the operators use internally, added to the input to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "size",
        "copies",
        "document",
        "block",
        "tile",
        "digest",
        "data",
        "length",
    ),
    *(
        "fingerprint",
        "label",
        "learned",
        "judged_id",
        "source_key",
        "rate",
        "col",
        "owner",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "one",
    "ONE",
    "one two",
    "one  two\n",
    "one two three",
    "a\0b \0",
    "\x1c \x85 \xa0  ",
    "É é ß İ",
    "😀 ไทย 汉字▁x",
    "a b c a b c a b c",
    "x" * 5000,
    "same line\nsame line\n\n \n \nsame line\r\n#*$%&|<>",
]


def words(text, lower=False):
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def generate_text(seed, n_words):
    """Generate text whose word frequencies follow Zipf's law."""
    rng = random.Random(seed)
    syllables = (
        "ka lo mi ne su ta ri on el un ba che dor fi gu ha jo pre sta wen ü".split()
    )

    def make_word(rank):
        word_rng = random.Random(rank)
        return "".join(word_rng.choices(syllables, k=1 + min(len(str(rank)), 3)))

    return " ".join(make_word(int(5000 ** rng.random())) for _ in range(n_words))


def mutate_text(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_documents_df(spark, texts, sources=None):
    """Build a DataFrame from texts or ``(doc_id, text)`` pairs, plus ``CONFLICTING_COLUMNS``."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    rows = [
        (*pair, source) for pair, source in zip(pairs, sources or [None] * len(pairs))
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}

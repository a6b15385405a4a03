"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

from rollcall.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "É é İ ẞ K",
    "no break or\x85split\x1chere",
    "nul\x00 nul nul\x00\x00",
    "😀 漢字 😀😀\r\n漢字",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "la " * 200,
]

# Column names the operators use internally, plus one that requires quoting.
INTERNAL_COLUMNS = (
    "count",
    "key",
    "line",
    "host",
    "hashes",
    "row",
    "shard",
    "start",
    "text_hash",
    "word",
    "a.b",
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def prose(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(docs_df, *result_columns):
    return docs_df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMNS, *result_columns)}
    )


def assert_other_columns_preserved(result_df):
    assert len(result_df.columns) == len(set(result_df.columns))
    assert {
        tuple(row[name] for name in INTERNAL_COLUMNS) for row in result_df.collect()
    } == {("mine",) * len(INTERNAL_COLUMNS)}

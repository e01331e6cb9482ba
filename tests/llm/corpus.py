"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from marketmill.sources.scratch import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document _document copy cut found key order row size shard slot score ids spans"
    " host path shape is_bad vector query"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two  words ",
    "no\xa0break\u2003here \x1f\x00 é É 😀 ▁",
]


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words, width=5):
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, source])`` rows, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_conflicting_columns(
        create_literal_df(spark, full_rows, schema).coalesce(2)
    )


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))

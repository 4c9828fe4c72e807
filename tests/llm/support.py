"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from reelspark.session import create_literal_df

DOCUMENTS = "doc_id long, text string, source string"
# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "accepted anchor block count data end host kept key label n_chars n_words offset path rank "
    "rejected_by row rule score shard size spans start taken target times verdict words"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  two\tthree\nfour",
    "no\u00a0break\u2003here \x1c\x85 nul\x00inside",
    "Ünïcode 日本語 😀 İ e\u0301 " * 12,
    "a " * 300,
    "z" * 3000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def generate_words(seed, length):
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 9)))
        for _ in range(length)
    ]


def apply_random_edits(original, seed, num_edits):
    edited = list(original)
    positions = random.Random(seed).sample(range(len(edited)), num_edits)
    for pos, word in zip(positions, generate_words(f"edit {seed}", num_edits)):
        edited[pos] = word
    return edited


def as_text(text):
    return " ".join(text) if isinstance(text, list) else text


def documents(spark, texts, partitions=3):
    """Build a DataFrame from texts or word lists (IDs from 0), or (doc_id, text[, source]) tuples."""
    records = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    records = [
        (doc_id, as_text(text), *(source or ["web"]))
        for doc_id, text, *source in records
    ]
    return create_literal_df(spark, records, DOCUMENTS).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df, key="doc_id"):
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def load_sample_texts(data_dir, table="documents"):
    ids, texts = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return dict(zip(ids.to_pylist(), texts.to_pylist()))

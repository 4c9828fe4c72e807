"""Queries that run each corpus operator on full tables with its production parameters.

Each query takes a session and a data directory and returns a few summary columns per row; use the
operators directly to get the texts, spans and files. Where a query can be expressed in plain SQL,
`sql/<name>.sql` contains the DuckDB equivalent.
"""

from __future__ import annotations

import os
import zlib
from importlib import resources
from itertools import cycle, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from reelspark.llm.arrays import counts_to_offsets
from reelspark.llm.corpus import map_chunks
from reelspark.llm.decontamination import find_leaks, flag_contamination
from reelspark.llm.html_text import extract_main_text
from reelspark.llm.minhash_dedup import MinHash, cluster_near_duplicates
from reelspark.llm.passage_dedup import dedup_passages
from reelspark.llm.personal_data import find_personal_data
from reelspark.llm.quality_rules import RULES, evaluate_documents
from reelspark.llm.source_mixing import Source, mix_sources
from reelspark.llm.suffix_dedup import dedup_exact_strings
from reelspark.llm.token_files import read_token_files, write_token_files
from reelspark.llm.url_filter import UrlRule, filter_urls
from reelspark.session import repartition_if_small
from reelspark.sources.scratch import create_scratch_folder

URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model of the rule-labeled URLs."""
    classified = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "probability"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it is kept."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_documents(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    base_failed = RULES["few_words"](evaluated) | RULES["repeated_windows"](evaluated)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    deduped = dedup_passages(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    n_passages = size("passages").cast("long").alias("n_passages")
    return deduped.select(
        "doc_id", "n_words", "n_removed", n_passages, "passages", "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a similarity threshold of 0.85 and flag the first in each cluster."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return cluster_near_duplicates(docs, MinHash(threshold_percent=85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix the size of the corpus."""
    report = mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).report()
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings and hash the rest."""
    deduped = dedup_exact_strings(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a hash for the four most reliable kinds."""
    detected = find_personal_data(read_table(spark, data_dir, "documents"))
    base_kinds = ("email", "ip", "card", "phone")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detected.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(
        repartition_if_small(docs), read_table(spark, data_dir, "benchmark")
    )
    return flag_contamination(docs, leaks)


def token_checksums(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the documents as token files and return the `write_and_check_tokens` report."""
    return write_and_check_tokens(read_table(spark, data_dir, "documents"), target)


def write_and_check_tokens(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's `start`, `n_tokens` and token id CRC-32.

    `target` defaults to a scratch folder, `tokenizer_dir` to the TOKENIZER_DIR environment variable.
    """
    target = target or create_scratch_folder(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, target, tokenizer_file)

    def compute_checksums(chunk: pa.RecordBatch) -> tuple:
        ids = chunk["ids"].flatten().to_numpy().astype("<u4")
        counts = chunk["ids"].value_lengths().to_numpy()
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(counts_to_offsets(counts).tolist())
        ]
        return chunk["doc_id"], chunk["start"], counts, checksums

    tokens = read_token_files(docs.sparkSession, target)
    return map_chunks(
        tokens,
        "ids",
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB SQL for the query function called `name`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )

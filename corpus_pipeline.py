"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py <data folder> <new output folder>

The data folder contains `documents.parquet` and `benchmark.parquet`. Each stage's output is
materialized before the next stage reads it, so losing an executor never recomputes earlier stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelspark.llm.corpus import store
from reelspark.llm.decontamination import drop_contaminated, find_leaks
from reelspark.llm.minhash_dedup import drop_near_duplicates
from reelspark.llm.quality_rules import filter_by_quality
from reelspark.llm.queries import read_table, rotating_weights, write_and_check_tokens
from reelspark.llm.source_mixing import mix_sources
from reelspark.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the quality rules, dropping null and empty texts but keeping duplicate rows."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each connected component of near-duplicates (similarity >= 0.8).

    One row is kept per id. Rows with a null id and documents with no words are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item, along with all rows sharing their id."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times.

    A null source is treated as its own source. Documents with no words are excluded.
    """
    return mix_sources(docs, rotating_weights).documents()


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position and checksum.

    Every row is written, including duplicates. Null text is encoded as just the end token id.
    """
    return write_and_check_tokens(docs, target)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing tokens to `target` or a scratch folder.

    The first stage drops null and empty texts, and the second drops duplicate rows. Extra columns
    pass through to the last stage regardless of their names. No stage truncates text, and every
    stage returns an empty result for empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    for _, stage in selection_stages:
        docs = store(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, target)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="a new folder for the token files and their checksums"
    )
    args = parser.parse_args()
    checksums = run(build_session(), args.data_dir, args.target)
    checksums.write.parquet(f"{args.target}/checksums")


if __name__ == "__main__":
    main()

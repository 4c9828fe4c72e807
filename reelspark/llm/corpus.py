"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.llm.arrays import find_run_offsets
from reelspark.session import setting
from reelspark.sources.scratch import materialize

# Words are delimited by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text per chunk, sized so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id, returning `doc_id` and a non-null `text`.

    Keeps the lexicographically greatest text per id, and all rows with a null id. Duplicate ids
    are rare, so checking for them first usually avoids shuffling the text.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    docs_with_id = texts.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").count() == 0:
        return texts
    deduplicated = docs_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))
    return deduplicated.unionByName(texts.where("doc_id IS NULL"))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and clean up its shuffle files, which downstream steps no longer need."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark `df` as the build side of a shuffle hash join.

    Use on the narrow side of a join with texts or sets. That side grows with the corpus, so it is
    never broadcast, and hashing it one partition at a time avoids sorting the wide rows.
    """
    return df.hint("shuffle_hash")


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_chunks(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each with about `size` bytes or list elements in `column`."""
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    cumulative_sizes = np.cumsum(length_fn(batch[column]).fill_null(0).to_numpy() + 1)
    for start, end in pairwise(find_run_offsets(cumulative_sizes // size)):
        yield batch.slice(start, end - start)


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk from `iter_chunks`; it must return columns in `schema` order."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, column, size):
                yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))

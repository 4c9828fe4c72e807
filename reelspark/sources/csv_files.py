"""Lossless CSV reader and writer.

Dialect: header row, comma delimiter, UTF-8, and embedded quotes escaped by doubling. Nulls are
unquoted empty fields; empty strings are quoted empty fields.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from reelspark.sources.strict_types import as_read, strictly_typed

# Cap the file size, since multiline CSV is not splittable and each file is read by a single task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header row."""
    df.write.options(
        **_DIALECT,
        nullValue="",
        emptyValue='""',
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or folder, failing the job on a header or type mismatch.

    If `line_breaks` is set and the schema has string columns, each file is read by a single task.
    Otherwise files of any size are splittable, and a line break inside a field fails the job.
    """
    has_string_columns = any(
        isinstance(column.dataType, StringType) for column in schema
    )
    raw_df = (
        spark.read.schema(as_read(schema))
        .options(
            **_DIALECT,
            multiLine=line_breaks and has_string_columns,
            mode="FAILFAST",
            enforceSchema=False,
            unescapedQuoteHandling="RAISE_ERROR",
            # Spark parses an unquoted empty field as this sentinel, then converts it to null. The
            # default is the empty string, which would also convert quoted empty fields to null.
            nullValue=uuid4().hex,
        )
        .csv(path)
    )
    return strictly_typed(raw_df, schema)

"""Read and write a tokenized corpus as ORC files.

`<path>/tokens` holds one file per shard and one row per document, sorted by ascending `doc_id`.
ORC run-length encodes the integers and keeps a row index with min/max statistics and a Bloom filter
on `doc_id` for every 1,000 rows. Stripes are read in parallel, and predicate pushdown on `doc_id`
skips row groups that cannot match. `<path>/shards`, written last, holds each shard's start offset.
"""

from __future__ import annotations

import json
import os
import re
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from reelspark.llm.arrays import (
    to_binary_column,
    counts_to_offsets,
    to_list_column,
    to_byte_buffer,
)
from reelspark.llm.corpus import arrow_schema, iter_chunks, share, sanitize_text
from reelspark.session import create_literal_df

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"
_INDEX_STRIDE = 1000
# Words are deduplicated per chunk of this size, then encoded a few hundred per string.
_CHUNK_BYTES = 1 << 24
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64


class TextEncoder:
    """Batch tokenizer that encodes each distinct word in a batch only once.

    A byte-level tokenizer never merges a visible character with the whitespace after it, so texts
    can be split there without changing their token ids. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _splits_before_whitespace(json.loads(config_json)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        if self._token_bytes is None:
            return self._encode_strings(texts)
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where safe, encode them, and split the ids per word by byte length."""
        data, offsets = to_byte_buffer(words)
        is_split = ~_word_ends(data)[offsets]
        is_split[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_strings(
            to_binary_column(data, offsets[is_split]).cast(pa.large_string())
        )
        return to_list_column(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays, counts = [np.empty(0, np.int32)], []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_arrays.append(np.fromiter(chain.from_iterable(ids), np.int32))
            counts += map(len, ids)
        return np.concatenate(id_arrays), counts_to_offsets(np.array(counts, np.int64))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int = 0,
    stripe_bytes: int = 1 << 25,
) -> None:
    """Tokenize each row's `text`, append `eos_id`, and write the token ids to a new directory.

    Null or empty text yields only `eos_id`. Documents are not deduplicated. Rows with the same
    `doc_id` are ordered by text hash, and null ids sort last. Other columns are ignored.
    The tokenizer file is only needed on the driver. Text is never truncated, and an empty input
    produces files with no rows.
    """
    spark = docs.sparkSession
    schema = arrow_schema(_TOKENS_SCHEMA)
    encoder = share(spark, TextEncoder(tokenizer_file))

    def encode_shard(batches):
        # Each task has one core, but tokenizers defaults to one thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_count = 0
        for batch in batches:
            for chunk in iter_chunks(batch, "text", _CHUNK_BYTES):
                ids, offsets = encoder.value.encode(chunk["text"])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                columns = [
                    token_count + offsets[:-1],
                    np.diff(offsets),
                    to_list_column(ids, offsets),
                ]
                yield pa.record_batch(
                    [chunk["doc_id"], chunk["shard"], *columns], schema=schema
                )
                token_count += len(ids)

    texts = docs.select(
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
        spark_partition_id().alias("origin"),
    )
    # The last sort key acts as a salt, letting heavily duplicated rows spread across shards.
    sorted_df = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin")
    sharded = sorted_df.select("doc_id", spark_partition_id().alias("shard"), "text")
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": _INDEX_STRIDE,
        "orc.rows.between.memory.checks": _INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sharded.mapInArrow(encode_shard, _TOKENS_SCHEMA).write.options(**options).orc(
        f"{path}/tokens"
    )

    # Safe to collect: one row per shuffle partition, regardless of corpus size.
    shard_sizes = dict(
        sorted(_read_tokens(spark, path).groupBy("shard").sum("n_tokens").collect())
    )
    shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    create_literal_df(spark, shard_starts, _SHARDS_SCHEMA).coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`."""
    shards = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    start = (col("shard_start") + col("start_in_shard")).alias("start")
    joined = _read_tokens(spark, path).join(broadcast(shards), "shard")
    return joined.select("doc_id", start, "n_tokens", "ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _splits_before_whitespace(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and config["model"].get("type") == "BPE"
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the offsets in [0, len(data)] where a space or line feed follows a visible character.

    Visible characters are printable ASCII and those whose UTF-8 lead byte is not shared with any
    whitespace character: U+00C0 to U+07FF and U+4000 to U+FFFF.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_word_end

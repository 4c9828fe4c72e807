"""Test token files against a reference that tokenizes each full text individually."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from reelspark.llm.queries import TOKENIZER_NAME, token_checksums
from reelspark.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_text,
    documents,
    generate_words,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoding_distinct_words_once_preserves_token_ids(name):
    fragments = [
        *"  \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000aé7.'’日😀\u0301",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, offsets = TextEncoder(tokenizer_path).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_sample_offsets_and_checksums_match_reference(
    spark, sample_dir, ids_of, many_partitions
):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = ids_of(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows(token_checksums(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_in_order(
    spark, target, tokenizer_file, ids_of, many_partitions
):
    records = [
        (-(2**62), as_text(generate_words(1, 100_000))),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twin")] * 40,
    ]
    records += [(None, "last")]
    write_token_files(
        with_conflicting_columns(documents(spark, records)), target, tokenizer_file
    )
    ids_per_doc = [ids_of(text) for _, text in records]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(records, starts, ids_per_doc)
    ]
    assert rows(read_token_files(spark, target)) == rows(expected)
    files = sorted(Path(target).glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == ids_per_doc


def test_stripes_and_bloom_filters_enable_data_skipping(
    spark, target, tokenizer_file, configure
):
    docs = spark.range(40_000).selectExpr("2 * id AS doc_id", "md5(string(id)) AS text")
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "200k",
        }
    )
    write_token_files(docs, target, tokenizer_file, stripe_bytes=1 << 17)
    (file,) = Path(target).glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 3
    tokens_df = spark.read.orc(str(file))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 3

    def count_scanned_rows(doc_id):
        filtered_df = tokens_df.where(tokens_df.doc_id == doc_id)
        assert len(filtered_df.collect()) == (doc_id % 2 == 0)
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(50_500) <= 1000 and count_scanned_rows(50_501) == 0


def test_writes_empty_table_and_rejects_existing_path(spark, target, tokenizer_file):
    write_token_files(documents(spark, []), target, tokenizer_file)
    assert rows(read_token_files(spark, target)) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, ["text"]), target, tokenizer_file)

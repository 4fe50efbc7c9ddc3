"""Tests token tables against the underlying tokenizer and an independent ORC reader."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, spark_partition_id
from tokenizers import Tokenizer

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.kernels import tokenizing
from shoptrail.llm.queries import TOKENIZER_FILE, orc_token_ids
from shoptrail.llm.token_files import OrcLayout, read_shards, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    random_words,
    text,
    make_sliced_array,
)
from tests.support.compare import rows

FRAGMENTS = [*" \n\t  　\x85\x1c.,'<7é漢😀", "  ", "word", "'s", "...", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.parametrize(
    ("name", "as_text"),
    [(TOKENIZER_FILE, False), (TOKENIZER_FILE, True), ("word_bpe_49k.json", False)],
)
def test_chunked_encoding_matches_full_text_encoding_with_small_cache(
    monkeypatch, name, as_text
):
    monkeypatch.setattr(tokenizing._TokenCache, "SLOTS", 16)
    monkeypatch.setattr(tokenizing._TokenCache, "CAPACITY", 150)
    encoder = tokenizing.Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), 9, as_text
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    reference_tokenizer.encode_special_tokens = as_text

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=300)
    def assert_matches_reference(texts):
        expected = [
            [*reference_tokenizer.encode(doc_text, add_special_tokens=False).ids, 9]
            for doc_text in texts
        ]
        assert encoder.encode(make_sliced_array(texts)).to_pylist() == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order(spark, output, tokenizer):
    input_rows = EDGE_CASE_ROWS + [
        (i * 7 % 40, text(random_words(i, i))) for i in range(40)
    ]
    write_tokens(
        make_corpus(spark, input_rows), output, tokenizer_file(), 0, OrcLayout(shards=4)
    )
    stored = rows(read_tokens(spark, output), "start", "doc_id", "n_tokens", "ids")

    assert [row[1] for row in stored] == [row[0] for row in sort_rows(input_rows)]
    assert [row[0] for row in stored] == list(
        accumulate((len(row[3]) for row in stored[:-1]), initial=0)
    )
    assert all(len(ids) == count and ids[-1] == 0 for _, _, count, ids in stored)
    decoded = sort_rows(
        (doc_id, tokenizer.decode(ids[:-1])) for _, doc_id, _, ids in stored
    )
    assert decoded == sort_rows((row[0], row[1] or "") for row in input_rows)
    files = sorted(Path(output, "tokens").glob("*.orc"))
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row[3] for row in stored]
    assert read_shards(spark, output).count() == len(files) == 4


def count_scanned_rows(df):
    """Run the query and return the number of rows the file scan emits, before Spark applies its own filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_lookups_skip_by_index_and_bloom_filter(
    spark, output, configure
):
    docs = spark.range(0, 40_000, 2).select(
        col("id").alias("doc_id"), sha1(F.bin("id")).alias("text")
    )
    layout = OrcLayout(
        shards=1, stripe_bytes=1 << 16, index_rows=1000, bloom_false_positives=1e-4
    )
    write_tokens(docs, output, tokenizer_file(), 0, layout)
    (file,) = map(orc.ORCFile, Path(output, "tokens").glob("*.orc"))
    assert (
        file.nstripes > 4
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    stored = spark.read.orc(f"{output}/tokens")
    assert stored.select(spark_partition_id()).distinct().count() > 4
    assert 0 < count_scanned_rows(stored.where("doc_id = 20500")) <= 1000
    assert count_scanned_rows(stored.where("doc_id = 20501")) == 0
    assert rows(
        read_tokens(spark, output).where("doc_id in (0, 1)"), "doc_id", "start"
    ) == [(0, 0)]


def test_stored_corpus_offsets_and_checksums_match_tokenizer(
    spark, small_shop, output, tokenizer
):
    expected, start = [], 0
    for doc_id, doc_text in rows(read_documents(spark, small_shop), "doc_id", "text"):
        ids = [*tokenizer.encode(doc_text, add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows(orc_token_ids(spark, small_shop, output)) == expected


def test_empty_input_writes_empty_table_and_overwrite_is_rejected(spark, output):
    write_tokens(make_corpus(spark, []), output, tokenizer_file(), 0)
    assert rows(read_tokens(spark, output)) == []
    with pytest.raises(Exception, match="already exists"):
        write_tokens(make_corpus(spark, [(1, "new")]), output, tokenizer_file(), 0)

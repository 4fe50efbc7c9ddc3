"""End-to-end tests for the corpus pipeline."""

import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.queries import TOKENIZER_FILE
from shoptrail.llm.token_files import read_tokens
from shoptrail.sources.tables import create_small_df
from shoptrail.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    random_words,
    text,
)
from tests.support.compare import rows

BENCHMARK_ITEM = random_words(1, 30)


def write_corpus(spark, data_dir, input_rows):
    make_corpus(spark, input_rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(
        spark, [(1, text(BENCHMARK_ITEM))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, output):
    original = random_words(2, 300)
    input_rows = [
        (1, text(["again"] * 50)),
        (2, text(original)),
        (3, text(original)),
        (4, text(apply_random_edits(original, 0, 2))),
        (5, text(random_words(3, 80), apply_random_edits(BENCHMARK_ITEM, 0, 3))),
    ]
    docs = write_corpus(spark, output, input_rows + EDGE_CASE_ROWS)
    input_dtypes, stage_deltas = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        previous_docs, docs = docs, materialize(stage(spark, docs, output))
        assert docs.dtypes == input_dtypes or name == "token_output"
        count_deltas = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))
        count_deltas.subtract(doc_id for (doc_id,) in rows(previous_docs, "doc_id"))
        stage_deltas.append(
            {doc_id: delta for doc_id, delta in count_deltas.items() if delta}
        )

    assert stage_deltas == [
        dict.fromkeys([1, 901, 902, 903, 904, 905, 907, None], -1),
        dict.fromkeys([3, 4, 908], -1),
        {5: -1},
        {2: 2, 908: 2, 909: 4, None: 2, -(2**63): 2},
        {},
    ]


def test_full_run_writes_tokens_for_each_sampled_copy_of_clean_documents(spark, output):
    small_source_rows = [(1, text(random_words(11, 100)), "en", "a")]
    large_source_rows = [
        (i, text(random_words(i, 100)), "en", "b") for i in range(20, 30)
    ]
    rejected_rows = [
        (2, None),
        (3, text(["again"] * 50)),
        (4, f"{small_source_rows[0][1]} more"),
        (5, text(random_words(3, 80), BENCHMARK_ITEM)),
    ]
    write_corpus(spark, output, small_source_rows + large_source_rows + rejected_rows)
    index_rows = rows(
        corpus_pipeline.run(spark, output, f"{output}/result"),
        "doc_id",
        "start",
        "n_tokens",
    )

    token_rows = rows(read_tokens(spark, f"{output}/result"))
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    clean_texts = {
        doc_id: doc_text
        for doc_id, doc_text, *_ in small_source_rows + large_source_rows
    }
    assert all(
        tokenizer.decode(ids[:-1]) == clean_texts[doc_id] and ids[-1] == 0
        for doc_id, *_, ids in token_rows
    )
    assert index_rows == [row[:3] for row in token_rows]
    # The first source is capped at three times its size, which leaves 800 of the 1,100 words for the second.
    assert list(Counter(doc_id for doc_id, *_ in token_rows).values()) == [3] + [1] * 8


def test_token_table_is_empty_when_all_documents_are_filtered_out(spark, output):
    write_corpus(spark, output, EDGE_CASE_ROWS[:4])
    assert rows(corpus_pipeline.run(spark, output, f"{output}/result")) == []
    assert rows(read_tokens(spark, f"{output}/result")) == []

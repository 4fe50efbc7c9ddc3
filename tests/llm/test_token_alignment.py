"""Tests tokenizer alignment against a reference implementation that iterates over every token and link."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, count, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm.corpus import read_documents
from shoptrail.llm.kernels.token_groups import TokenGroups, Tokens, Vocabulary
from shoptrail.llm.queries import PIECE_MODEL_FILE, TOKENIZER_FILE, tokenizer_alignment
from shoptrail.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from shoptrail.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows
from tests.support.compare import rows

FRAGMENTS = [
    *"aa  \n\t\r.,'é漢😀\x00 -=",
    "the",
    " the",
    "'s",
    "2024",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]
EDGE_CASE_DOCS = [
    *enumerate(
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 30))
        for seed in range(300)
    ),
    (300, "a ▁ is read as a space"),
    (301, "ab" * 300),
    (302, "a" * 11 + " a aa aaa aaaa"),
]


@pytest.fixture(scope="module")
def files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    ]


def reference_groups(input_rows, files):
    """Yield each row's alignment groups as pairs of tokenizer A IDs and tokenizer B IDs."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    extra_code_points = count(256)
    char_to_byte = {
        chr(byte if byte in printable_bytes else next(extra_code_points)): byte
        for byte in range(256)
    }

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for _, text, *_ in input_rows:
        encoded, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ), tokenizer_b.encode(text or "")
        token_bytes = [
            bytes(map(char_to_byte.get, token)) for token in encoded.tokens
        ], list(map(decode_piece, b_ids))
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            yield []
            continue
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for groups, ids, side_ends in zip(
            groups_by_side, (encoded.ids, b_ids), end_offsets, strict=True
        ):
            for token_id, end in zip(ids, side_ends, strict=True):
                groups[-1].append(token_id)
                if end in shared_boundaries:
                    groups.append([])
        yield list(zip(*groups_by_side, strict=True))[:-1]


def reference_report(input_rows, files):
    """Return the expected report rows, with groups unhashed, and the document frequency of each token ID pair."""
    doc_groups = list(reference_groups(input_rows, files))
    doc_links = [
        Counter(link for group in groups for link in product(*group))
        for groups in doc_groups
    ]
    counts = Counter(link for links in doc_links for link in links)
    max_counts = defaultdict(int)
    for (a_id, _), doc_count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], doc_count)
    report = [
        (
            row[0],
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for link, occurrences in links.items()
                if counts[link] == max_counts[link[0]]
            ),
            sum(occurrences * counts[link] for link, occurrences in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for row, groups, links in zip(input_rows, doc_groups, doc_links, strict=True)
    ]
    return sort_rows(report), counts


def test_edge_case_alignment_and_scores_match_reference_regardless_of_head_keys(
    spark, files
):
    pair, (report, counts) = TokenizerPair(*files), reference_report(
        EDGE_CASE_DOCS + EDGE_CASE_ROWS, files
    )
    aligned = materialize(
        align_tokens(make_corpus(spark, EDGE_CASE_DOCS + EDGE_CASE_ROWS), pair)
    )
    link_counts = count_links(aligned, pair)
    assert rows(link_counts.table()) == sorted(
        (*link, doc_count) for link, doc_count in counts.items()
    )
    assert (
        link_counts.of_others.count()
        == sum(pair.twins[a_id] != b_id for a_id, b_id in counts)
        < len(counts)
    )
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    for head_keys in (0, 100, 1_000_000):
        assert rows(score_links(aligned, link_counts, head_keys), *columns) == report
    assert {(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (300, 901, 902)} < set(report)


def test_corpus_report_matches_reference(spark, small_shop, files):
    report, _ = reference_report(
        rows(read_documents(spark, small_shop), "doc_id", "text"), files
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in report
    ]
    assert rows(tokenizer_alignment(spark, small_shop)) == expected


def test_million_token_group_is_linked_by_distinct_ids():
    vocabulary = Vocabulary([b"x", b"xx"])
    repeats = 1_000_000
    a, b = (
        Tokens(np.array(ids), np.array([0, repeats + 1]))
        for ids in ([0] + [1] * repeats, [1] * repeats + [0])
    )
    groups = TokenGroups(a, b, vocabulary, vocabulary)
    exact_matches, links = groups.links(np.arange(2))
    assert (
        len(exact_matches.ids) == 0 and groups.sizes()["n_links"] == (repeats + 1) ** 2
    )
    assert np.stack(links[:3], axis=1).tolist() == [
        [0, 0, 1],
        [0, 1, repeats],
        [1, 0, repeats],
        [1, 1, repeats**2],
    ]


def test_invalid_utf8_produces_no_tokens(spark, files):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff62")).cast("string").alias("text")
    )
    assert rows(align_tokens(docs, TokenizerPair(*files)), "n_a", "n_b", "groups") == [
        (0, 0, "")
    ]


@pytest.mark.parametrize("given", [[], EDGE_CASE_ROWS[:2]], ids=["empty", "textless"])
def test_input_without_tokens_produces_zero_counts(spark, output, given):
    make_corpus(spark, given).write.parquet(f"{output}/documents.parquet")
    assert rows(tokenizer_alignment(spark, output)) == [
        (row[0], 0, 0, 0, 0, 0, 0, "") for row in given
    ]

"""Aligns the output of two tokenizers and learns a mapping between their token ids from a corpus.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. A text is split into *groups* at the byte offsets where
both have a token boundary, and every A token in a group is *linked* to each B token in that group. The links can be
used to transfer embeddings or predictions from one vocabulary to the other.

Most groups consist of one A token and its exact match (``twins``), the B token with identical bytes. Exact matches are
counted in a dense vector indexed by A id. Only the remaining id pairs are shuffled, after partial aggregation within
each task.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, try_validate_utf8
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import share, split_batches
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    run_indices,
    reduce_runs,
)
from shoptrail.llm.kernels.token_groups import (
    TokenGroups,
    Tokens,
    Vocabulary,
    decode_byte_level_vocab,
    decode_sentencepiece_vocab,
)
from shoptrail.llm.kernels.tokenizing import Encoder
from shoptrail.llm.lookups import (
    MAX_HEAD_KEYS,
    MISSING_FIELD_DDL,
    HeadLookup,
    materialize_with_tail_sums,
    split_head_and_tail,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables

_ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a_ids binary, b_ids binary"
_COUNTS_SCHEMA = pa.schema(
    {"key": pa.int64(), "n": pa.int64(), "twin_counts": pa.binary()}
)

_TEXT_BATCH_BYTES = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 20
# Number of partitions that sum the per-task count vectors before they are collected to the driver.
_VECTOR_SUM_PARTITIONS = 16


class TokenizerPair:
    """The vocabularies of a ``tokenizers`` JSON file (A) and a SentencePiece model (B).

    Both files are read on the driver. ``twins`` maps each A id to the B id with identical bytes, or -1 if none exists.
    """

    def __init__(self, byte_bpe_file: str, sentencepiece_file: str):
        self.definitions = (
            Path(byte_bpe_file).read_text(encoding="utf-8"),
            Path(sentencepiece_file).read_bytes(),
        )
        model = SentencePieceProcessor(model_proto=self.definitions[1])
        a_entries = decode_byte_level_vocab(self.definitions[0])
        b_entries = decode_sentencepiece_vocab(model)
        self.a = Vocabulary(a_entries)
        self.b = Vocabulary(b_entries)
        # Regular pieces take precedence: B only uses a byte-fallback token when no piece has the same bytes.
        b_id_by_bytes = {
            b_entries[b_id]: b_id
            for b_id in sorted(range(self.b.size), key=model.is_byte, reverse=True)
        }
        self.twins = np.array([b_id_by_bytes.get(entry, -1) for entry in a_entries])

    def groups(self, aligned: pa.RecordBatch) -> TokenGroups:
        """Rebuild the token groups for a batch of :func:`align_tokens` output."""
        return TokenGroups(
            self.a.unpacked(aligned["a_ids"]),
            self.b.unpacked(aligned["b_ids"]),
            self.a,
            self.b,
        )


class _Aligner:
    """Encodes and aligns texts with both tokenizers, which are loaded once per worker."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair

    @cached_property
    def _tokenizers(self) -> tuple[Encoder, SentencePieceProcessor]:
        bpe_json, model_proto = self._pair.definitions
        a_encoder = Encoder(bpe_json, end_id=-1, special_tokens_as_text=True)
        return a_encoder, SentencePieceProcessor(model_proto=model_proto)

    def _a_tokens(self, prefixed_texts: pa.Array) -> Tokens:
        encoded = self._tokenizers[0].encode(prefixed_texts)
        ids = encoded.values.to_numpy()
        return Tokens(
            ids[ids >= 0].astype(np.int64),
            counts_to_bounds(encoded.value_lengths().to_numpy() - 1),
        )

    def _b_tokens(self, texts: pa.Array) -> Tokens:
        encoded = pa.array(
            self._tokenizers[1].encode(texts.to_pylist(), num_threads=1),
            pa.list_(pa.int64()),
        )
        return Tokens(
            encoded.values.to_numpy(),
            counts_to_bounds(encoded.value_lengths().to_numpy()),
        )

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        pair = self._pair
        texts = batch["text"].cast(pa.string())
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        a = self._a_tokens(prefixed_texts)
        b = self._b_tokens(texts)
        is_lossless = pair.a.spells(a, prefixed_texts) & pair.b.spells(
            b, prefixed_texts
        )
        a, b = a.only(is_lossless), b.only(is_lossless)
        groups = TokenGroups(a, b, pair.a, pair.b)
        token_columns = {
            "groups": groups.notation(),
            "a_ids": pair.a.packed(a),
            "b_ids": pair.b.packed(b),
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], **groups.sizes(), **token_columns}
        )


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each text with both tokenizers and align the tokens. A space is prepended for A; B adds its own.

    Each output row has ``doc_id``; the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, formatted as
    ``a1,a2|b1;a3|b2,b3``; and ``a_ids`` and ``b_ids`` as packed little-endian integers. No special tokens are added,
    and any that appear in a text are treated as plain text.

    Null and empty texts produce no tokens, as do texts that fail to round-trip byte for byte through either tokenizer,
    such as invalid UTF-8 or text containing U+2581. Texts are never truncated. Duplicate rows and rows with a null id
    are encoded normally, and empty input produces empty output.
    """
    aligner = share(docs.sparkSession, _Aligner(pair))

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            aligner.value.align, split_batches(batches, batch_bytes=_TEXT_BATCH_BYTES)
        )

    text = coalesce(try_validate_utf8("text"), lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        align_partition, _ALIGNED_SCHEMA
    )


class LinkCounts(NamedTuple):
    """Document frequencies of linked token ids. ``of_twins`` holds the exact-match counts, indexed by A id.
    ``of_others`` is a materialized table with the count ``n`` of every other pair, whose ``key`` is
    ``a_id * pair.b.size + b_id``.
    """

    pair: TokenizerPair
    of_twins: np.ndarray
    of_others: DataFrame

    def table(self) -> DataFrame:
        """Return one row per linked ``a_id`` and ``b_id``, with its document frequency as ``n_documents``."""
        a_ids = np.flatnonzero(self.of_twins)
        b_vocab_size = self.pair.b.size
        exact_links = pa.table(
            {
                "a_id": a_ids,
                "b_id": self.pair.twins[a_ids],
                "n_documents": self.of_twins[a_ids],
            }
        )
        other_links = self.of_others.select(
            expr(f"key div {b_vocab_size}"), col("key") % b_vocab_size, "n"
        )
        return self.of_others.sparkSession.createDataFrame(exact_links).union(
            other_links
        )


def _document_frequencies(
    keys: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the number of documents containing each."""
    doc_keys = np.sort(keys * num_docs + doc_indices)
    keys = doc_keys[find_run_bounds(doc_keys)[:-1]] // num_docs
    run_bounds = find_run_bounds(keys)
    return keys[run_bounds[:-1]], np.diff(run_bounds)


def _count_partition_links(
    batches: Iterable[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial counts of non-exact pairs, then one row with its exact-match count vector."""

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table(
            [sums["key"], sums["n_sum"], pa.nulls(len(sums), pa.binary())],
            _COUNTS_SCHEMA,
        ).to_batches()

    exact_counts = np.zeros(pair.a.size, np.int64)
    buffer = []
    for batch in split_batches(batches, "a_ids"):
        if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
            yield from sum_by_key(buffer)
            buffer = []
        matches, links = pair.groups(batch).links(pair.twins)
        match_docs = run_indices(np.diff(matches.bounds))
        link_docs = run_indices(np.diff(links.bounds))
        # Exact matches also occur inside larger groups. A document that has a match in both forms counts once.
        is_exact = pair.twins[links.a] == links.b
        exact_ids = np.append(matches.ids, links.a[is_exact])
        exact_docs = np.append(match_docs, link_docs[is_exact])
        distinct_ids, counts = _document_frequencies(exact_ids, exact_docs, len(batch))
        exact_counts[distinct_ids] += counts
        keys = links.a * pair.b.size + links.b
        buffer.append(
            pa.table(
                _document_frequencies(
                    keys[~is_exact], link_docs[~is_exact], len(batch)
                ),
                ["key", "n"],
            )
        )
    if buffer:
        yield from sum_by_key(buffer)
        yield pa.record_batch(
            [[None], [None], [exact_counts.tobytes()]], _COUNTS_SCHEMA
        )


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = (
        np.frombuffer(vector.as_buffer(), np.int64)
        for batch in batches
        for vector in batch["twin_counts"]
    )
    if (first := next(vectors, None)) is not None:
        yield pa.record_batch({"twin_counts": [sum(vectors, first).tobytes()]})


def count_links(aligned: DataFrame, pair: TokenizerPair) -> LinkCounts:
    """Count documents per link in :func:`align_tokens` output. Duplicate rows count as separate documents."""
    broadcast_pair = share(aligned.sparkSession, pair)
    partial_counts = aligned.select("a_ids", "b_ids").mapInArrow(
        lambda batches: _count_partition_links(batches, broadcast_pair.value),
        "key long, n long, twin_counts binary",
    )
    with scratch_tables(aligned.sparkSession) as checkpoint:
        stored_counts = checkpoint(partial_counts)
        vectors = (
            stored_counts.select("twin_counts")
            .dropna()
            .repartition(_VECTOR_SUM_PARTITIONS)
        )
        sums = vectors.mapInArrow(_sum_vectors, "twin_counts binary").collect()
        other_counts = materialize(
            stored_counts.where(isnotnull("key"))
            .groupBy("key")
            .agg(F.sum("n").alias("n"))
        )
    broadcast_pair.destroy()
    exact_counts = sum(
        (np.frombuffer(vector, np.int64) for (vector,) in sums),
        np.zeros(pair.a.size, np.int64),
    )
    return LinkCounts(pair, exact_counts, other_counts)


def _score_batch(
    batch: pa.RecordBatch,
    pair: TokenizerPair,
    exact_scores: dict[str, np.ndarray],
    head: HeadLookup,
) -> pa.RecordBatch:
    matches, links = pair.groups(batch).links(pair.twins)
    is_exact = pair.twins[links.a] == links.b
    other_indices = np.flatnonzero(~is_exact)
    keys = links.a[other_indices] * pair.b.size + links.b[other_indices]
    sums = head.sums(
        keys, links.times[other_indices], np.searchsorted(other_indices, links.bounds)
    )
    for name, scores in exact_scores.items():
        sums[name] += reduce_runs(np.add, scores[matches.ids], matches.bounds)
        sums[name] += reduce_runs(
            np.add, scores[links.a] * links.times * is_exact, links.bounds
        )
    passthrough = batch.drop_columns(["a_ids", "b_ids"])
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns, strict=True)) | sums
    )


def score_links(
    aligned: DataFrame, counts: LinkCounts, max_head_keys: int = MAX_HEAD_KEYS
) -> DataFrame:
    """Score each document by the frequency of its links, replacing ``a_ids`` and ``b_ids`` with two score columns.

    ``n_best`` is the number of links with the highest count for their A id, including ties, and ``count_sum`` is the
    sum of all link counts. Unseen links contribute to neither. The ``max_head_keys`` most frequent non-exact pairs are
    broadcast and the rest are joined; the split does not affect the result.
    """
    pair = counts.pair
    max_counts = np.ones(counts.pair.a.size, np.int64)
    with scratch_tables(aligned.sparkSession) as checkpoint:
        max_df = checkpoint(
            counts.table().groupBy("a_id").agg(F.max("n_documents").alias("highest"))
        )
        max_table = max_df.toArrow()
        max_counts[max_table["a_id"].to_numpy()] = max_table["highest"].to_numpy()
        exact_scores = {
            "n_best": (counts.of_twins == max_counts).astype(np.int64),
            "count_sum": counts.of_twins,
        }

        other_counts = lookup_join(
            counts.of_others.withColumn("a_id", expr(f"key div {pair.b.size}")),
            max_df,
            ["a_id"],
        )
        score_columns = {
            "n_best": (col("n") == col("highest")).cast("long"),
            "count_sum": col("n"),
        }
        head, tail = split_head_and_tail(
            checkpoint(other_counts.withColumns(score_columns)),
            list(score_columns),
            max_head_keys,
        )
        broadcast_args = share(aligned.sparkSession, (pair, exact_scores, head))
        aligned = aligned.drop(*score_columns, "missing")
        schema = f"{aligned.drop('a_ids', 'b_ids').schema.toDDL()}, n_best long, count_sum long, {MISSING_FIELD_DDL}"

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _score_batch(batch, *broadcast_args.value)
                for batch in split_batches(batches, "a_ids")
            )

        scored = materialize_with_tail_sums(
            aligned.mapInArrow(score_partition, schema), tail
        )
    broadcast_args.destroy()
    return scored

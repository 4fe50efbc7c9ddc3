"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a network trained on the corpus.

1. Count all words in the corpus. Each frequent word gets its own token. A rare word is predicted first as its
   *shape* (the character classes of its first and last character), and then by its relative frequency among the rare
   words of that shape. The rare word counts stay in a table that is joined to the words being scored.
2. Mask and train on every position of every distinct text. In each of a few *phases*, tasks train replicas of the
   network on bounded shards of the texts, and the replicas' weights are averaged through a shuffle. Only the
   aggregated weights are collected to the driver.
3. Predict every word of every document from its left and right context, and sum the log-probabilities.

A network overestimates the likelihood of its training data, so the texts are split into *folds* and each fold is
scored by a network trained on all the other folds (cross-fitting).

A *word* is a run of characters other than ASCII whitespace.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exp,
    explode,
    length,
    lit,
    log,
    pmod,
    rint,
    shiftright,
    try_divide,
    xxhash64,
)

from shoptrail.llm.batches import apply_text_kernel, share, split_batches, text_or_empty
from shoptrail.llm.counting import count_keys, find_count_threshold
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    pack,
    reduce_runs,
    mix64,
    to_struct_array,
    unpack,
)
from shoptrail.llm.kernels.window_network import WindowNetwork, windows
from shoptrail.llm.kernels.words import Words, split_words
from shoptrail.llm.lookups import (
    MAX_HEAD_KEYS,
    MISSING_FIELD_DDL,
    HeadLookup,
    split_head_and_tail,
    numbered,
    join_tail_sums,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import materialize, scratch_tables

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    ",;:",
    string.printable,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            7,
        )
        for byte in range(256)
    ],
    np.uint64,
)
_NUM_WORD_SHAPES = 64
_WEIGHTS_PER_BLOCK = 4096
# Smoothing pseudocount: an unseen word is half as likely as a word of the same shape that was seen once.
_UNSEEN_COUNT = 0.5
# Log values are summed as fixed-point integers in this unit, so the sum does not depend on row order.
_LOG_UNIT = 2.0**-26

_ENCODED_SCHEMA = f"fold int, tokens binary, gain long, {MISSING_FIELD_DDL}"


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters.

    The context window spans ``side_words`` words on each side. Up to ``vocabulary_size`` words that occur at least
    twice get their own token. Each task trains on about ``shard_examples`` positions, in batches of up to
    ``batch_examples``, and runs at least ``shard_steps`` steps to avoid underfitting a small corpus. If ``folds`` is 1,
    a single network is trained on all texts and scores them all.
    """

    side_words: int = 2
    vocabulary_size: int = 16_000
    embedding_size: int = 16
    hidden_size: int = 32
    output_branches: tuple[int, ...] = (8, 16)
    folds: int = 2
    phases: int = 4
    shard_examples: int = 2_000_000
    batch_examples: int = 16_384
    shard_steps: int = 80
    learning_rate: float = 0.1
    seed: int = 0


def _word_keys(words: Words) -> np.ndarray:
    """Return a hash of each word, with the word's shape in the lowest six bits."""
    shapes = (
        _BYTE_TO_CHAR_CLASS[words.data[words.starts]] * np.uint64(8)
        + _BYTE_TO_CHAR_CLASS[words.data[words.ends - 1]]
    )
    return (words.hashes() * np.uint64(_NUM_WORD_SHAPES) + shapes).view(np.int64)


class Vocabulary:
    """Maps frequent words and word shapes to a single range of token IDs, in descending order of frequency."""

    def __init__(self, frequent: pa.Table, rare: pa.Table):
        # Add one to each shape's count to account for unseen words.
        shape_counts = np.ones(_NUM_WORD_SHAPES, np.int64)
        shape_counts[rare["shape"].to_numpy()] += rare["n"].to_numpy()
        frequent = frequent.sort_by("word")
        counts = np.concatenate([shape_counts, frequent["n"].to_numpy()])
        order = np.argsort(-counts, kind="stable")

        self._words = pd.Index(frequent["word"].to_numpy())
        self._numbers = np.argsort(order).astype("<u2")
        self.counts = counts[order]
        self.is_shape = order < _NUM_WORD_SHAPES
        unseen_probs = _UNSEEN_COUNT / (self.counts - 1 + _UNSEEN_COUNT)
        self.log_share_if_unseen = np.where(self.is_shape, np.log(unseen_probs), 0)

    def tokens(self, word_keys: np.ndarray) -> np.ndarray:
        """Return each word's token ID, falling back to the shape token for out-of-vocabulary words."""
        indices = self._words.get_indexer(word_keys)
        return self._numbers[
            np.where(
                indices >= 0,
                _NUM_WORD_SHAPES + indices,
                word_keys & (_NUM_WORD_SHAPES - 1),
            )
        ]


class Lexicon(NamedTuple):
    """A vocabulary whose size is bounded by the settings, and a materialized table with the count ``n`` of every
    out-of-vocabulary ``word``.
    """

    vocabulary: Vocabulary
    rare_counts: DataFrame


class MaskedModel(NamedTuple):
    """A masked language model with one row of ``weights`` per fold."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray


def _build_lexicon(docs: DataFrame, size: int) -> Lexicon:
    def extract_word_keys(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"word": _word_keys(split_words(batch["text"]))})

    if size + _NUM_WORD_SHAPES >= 1 << 16:
        raise ValueError(
            "Tokens are stored in 16 bits, so vocabulary_size must be below 65,472"
        )
    counts = materialize(
        count_keys(docs.select(text_or_empty()), extract_word_keys, "word long")
    )
    is_frequent = col("n") >= max(2, find_count_threshold(counts, size))
    rare_counts = counts.where(~is_frequent)
    shape_counts = rare_counts.groupBy(
        pmod("word", lit(_NUM_WORD_SHAPES)).alias("shape")
    ).agg(F.sum("n").alias("n"))
    return Lexicon(
        Vocabulary(counts.where(is_frequent).toArrow(), shape_counts.toArrow()),
        rare_counts,
    )


def _assign_folds(tokens: np.ndarray, bounds: np.ndarray, folds: int) -> np.ndarray:
    """Assign each text to a fold by hashing its tokens, so texts with identical tokens share a fold."""
    digests = reduce_runs(
        np.add, mix64(tokens.astype(np.uint64) + np.uint64(1)), bounds, np.uint64
    )
    return (mix64(digests) % np.uint64(folds)).astype(np.int32)


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, rare_gains: HeadLookup, folds: int
) -> pa.StructArray:
    words = split_words(texts)
    keys = _word_keys(words)
    tokens = vocabulary.tokens(keys)
    rare_indices = np.flatnonzero(vocabulary.is_shape[tokens])
    gains = rare_gains.sums(
        keys[rare_indices],
        np.ones_like(rare_indices),
        np.searchsorted(rare_indices, words.bounds),
    )
    return to_struct_array(
        fold=_assign_folds(tokens, words.bounds, folds),
        tokens=pack(tokens, words.bounds),
        **gains,
    )


def _encode_documents(
    docs: DataFrame, lexicon: Lexicon, folds: int, head_keys: int = MAX_HEAD_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded documents and the tail (non-broadcast part) of the rare word lookup table.

    Each encoded row has a ``fold``, packed ``tokens``, and a ``gain``: the log-likelihood gained by using its rare
    words' counts instead of treating them as unseen. The gain does not yet include words in the tail.
    """
    gain = rint(log(col("n") / _UNSEEN_COUNT) / _LOG_UNIT).cast("long").alias("gain")
    head, tail = split_head_and_tail(
        lexicon.rare_counts.select(col("word").alias("key"), "n", gain),
        ["gain"],
        head_keys,
    )
    broadcast = share(docs.sparkSession, (lexicon.vocabulary, head))
    encoded = apply_text_kernel(
        lambda texts: _encode(texts, *broadcast.value, folds), _ENCODED_SCHEMA
    ).alias("encoded")
    return numbered(docs.select("doc_id", encoded).select("doc_id", "encoded.*")), tail


def _text_key() -> dict[str, Column]:
    """Return the join key columns that identify a token sequence: its hash and its length."""
    return {
        "key": xxhash64("tokens"),
        "n_words": shiftright(length("tokens"), 1).cast("long"),
    }


def _deduplicate_texts(encoded: DataFrame) -> DataFrame:
    return encoded.select("fold", "tokens").distinct().withColumns(_text_key())


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum weighted blocks incrementally, so a task holds one sum per block regardless of the number of replicas."""
    sums = defaultdict(float)
    for batch in batches:
        for row in batch.to_pylist():
            sums[row["block"]] += row["examples"] * np.frombuffer(
                row["weights"], np.float32
            ).astype(np.float64)
    for block_id, total in sums.items():
        yield pa.record_batch({"block": [block_id], "total": [total.tobytes()]})


def _train_phase(
    texts: DataFrame,
    examples: np.ndarray,
    model: MaskedModel,
    settings: TrainingSettings,
) -> np.ndarray:
    """Train one replica per shard and return the average of each network's replicas, weighted by shard size.

    ``examples`` holds the number of training examples in ``texts`` for each ``network``.
    """
    broadcast = share(texts.sparkSession, (model.network, model.weights))
    block_bounds = np.append(
        np.arange(0, model.weights.shape[1], _WEIGHTS_PER_BLOCK), model.weights.shape[1]
    )

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        (network, weights), shard = broadcast.value, pa.Table.from_batches(
            batches
        ).sort_by("key")
        network_id = shard["network"][0].as_py()
        masked = windows(
            *unpack(shard["tokens"].combine_chunks(), "<u2"), network.side, network.edge
        )
        shuffled = masked.take(
            np.random.default_rng(settings.seed).permutation(len(masked)), axis=0
        )
        steps = max(settings.shard_steps, ceil(len(masked) / settings.batch_examples))
        blocks = pack(
            network.trained(
                weights[network_id], shuffled, steps, settings.learning_rate
            ),
            block_bounds,
        )
        block_ids = network_id * len(blocks) + np.arange(len(blocks))
        yield pa.record_batch(
            {
                "block": block_ids,
                "examples": np.full_like(block_ids, len(masked)),
                "weights": blocks,
            }
        )

    shard_counts = -(-examples // settings.shard_examples)
    shard_offset, num_shards = (
        lit(values.tolist())[col("network")]
        for values in (counts_to_bounds(shard_counts), shard_counts)
    )
    sharded = texts.repartitionById(
        int(shard_counts.sum()),
        (shard_offset + pmod(xxhash64("key"), num_shards)).cast("int"),
    )
    replica_blocks = sharded.mapInArrow(
        train_replica, "block long, examples long, weights binary"
    )
    totals = (
        replica_blocks.repartition("block")
        .mapInArrow(_sum_blocks, "block long, total binary")
        .toArrow()
    )
    broadcast.destroy()
    sums = unpack(totals.sort_by("block")["total"].combine_chunks(), np.float64)[0]
    weights = model.weights.copy()
    has_examples = examples > 0
    weights[has_examples] = (
        sums.reshape(has_examples.sum(), -1) / examples[has_examples, None]
    )
    return weights


def _train(
    texts: DataFrame, lexicon: Lexicon, settings: TrainingSettings
) -> MaskedModel:
    sizes = (
        settings.side_words,
        settings.embedding_size,
        settings.hidden_size,
        settings.output_branches,
    )
    network = WindowNetwork(lexicon.vocabulary.counts, *sizes)
    folds = settings.folds
    model = MaskedModel(
        lexicon, network, np.tile(network.initial_weights(settings.seed), (folds, 1))
    )

    network_ids = (
        array_remove(lit(list(range(folds))), col("fold"))
        if folds > 1
        else array("fold")
    )
    assignment_cols = {
        "phase": pmod("key", lit(settings.phases)),
        "network": explode(network_ids),
    }
    training_texts = texts.where(col("n_words") > 0).withColumns(assignment_cols)
    for phase, totals in groupby(
        sorted(training_texts.groupBy("phase", "network").sum("n_words").collect()),
        itemgetter(0),
    ):
        examples = np.zeros(folds, np.int64)
        for _, network_id, total in totals:
            examples[network_id] = total
        phase_texts = training_texts.where(col("phase") == phase).select(
            "network", "key", "tokens"
        )
        model = model._replace(
            weights=_train_phase(phase_texts, examples, model, settings)
        )
    return model


def _compute_log_likelihoods(
    texts: pa.RecordBatch,
    vocabulary: Vocabulary,
    network: WindowNetwork,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Compute ``if_unseen``, the log-likelihood of each text with all its rare words treated as unseen."""
    tokens, bounds = unpack(texts["tokens"], "<u2")
    masked = windows(tokens, bounds, network.side, network.edge)
    token_folds = np.repeat(texts["fold"].to_numpy(), np.diff(bounds))
    log_probs = vocabulary.log_share_if_unseen[tokens]
    for fold, fold_weights in enumerate(weights):
        fold_indices = np.flatnonzero(token_folds == fold)
        log_probs[fold_indices] += network.log_probabilities(
            fold_weights, masked.take(fold_indices, axis=0)
        )
    log_likelihoods = pa.array(reduce_runs(np.add, log_probs, bounds, np.float64))
    return texts.select(["key", "n_words"]).append_column("if_unseen", log_likelihoods)


def _score(
    encoded: DataFrame, texts: DataFrame, tail: DataFrame, model: MaskedModel
) -> DataFrame:
    """Run inference once on each of the distinct ``texts`` and join the scores back to the ``encoded`` rows."""
    broadcast = share(
        encoded.sparkSession, (model.lexicon.vocabulary, model.network, model.weights)
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_log_likelihoods(batch, *broadcast.value)
            for batch in split_batches(batches, "tokens")
        )

    predictions = texts.mapInArrow(
        predict, "key long, n_words long, if_unseen double"
    ).dropDuplicates(list(_text_key()))
    doc_gains = join_tail_sums(encoded.withColumns(_text_key()).drop("tokens"), tail)
    scored = materialize(lookup_join(doc_gains, predictions, list(_text_key())))
    broadcast.destroy()
    log_likelihood = col("if_unseen") + col("gain") * _LOG_UNIT
    perplexity = exp(-try_divide(log_likelihood, "n_words")).alias("pseudo_perplexity")
    return scored.select(
        "doc_id", "n_words", log_likelihood.alias("log_likelihood"), perplexity, "fold"
    )


def train_masked_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> MaskedModel:
    """Train a model on every position of every text. Texts are deduplicated for training, but duplicates still
    contribute to the word counts. Null or empty texts produce no training examples.

    The result depends on the seed, not on row order or partitioning. A network with no training data, for example
    when the input is empty, predicts by frequency alone.
    """
    lexicon = _build_lexicon(docs, settings.vocabulary_size)
    encoded, _ = _encode_documents(docs, lexicon, settings.folds)
    with scratch_tables(docs.sparkSession) as materialize_temp:
        return _train(materialize_temp(_deduplicate_texts(encoded)), lexicon, settings)


def score_documents(
    docs: DataFrame, model: MaskedModel, head_keys: int = MAX_HEAD_KEYS
) -> DataFrame:
    """Return each row's ``n_words``, summed conditional ``log_likelihood``, ``pseudo_perplexity`` (lower for texts
    more similar to the corpus), and the ``fold`` whose network scored it.

    Counts for the ``head_keys`` most frequent rare words are broadcast and the rest are joined; the split does not
    affect the result. A null or empty text has 0 words, a log-likelihood of 0 and a null perplexity. Texts are never
    truncated. Duplicate rows and rows with a null ID are scored normally, and empty input produces empty output.
    """
    encoded, tail = _encode_documents(
        docs, model.lexicon, len(model.weights), head_keys
    )
    with scratch_tables(docs.sparkSession) as materialize_temp:
        encoded = materialize_temp(encoded)
        return _score(encoded, _deduplicate_texts(encoded), tail, model)


def score_corpus(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a model on ``docs`` and score them as in :func:`score_documents`, encoding them once for both steps."""
    lexicon = _build_lexicon(docs, settings.vocabulary_size)
    encoded, tail = _encode_documents(docs, lexicon, settings.folds)
    with scratch_tables(docs.sparkSession) as materialize_temp:
        encoded = materialize_temp(encoded)
        texts = materialize_temp(_deduplicate_texts(encoded))
        return _score(encoded, texts, tail, _train(texts, lexicon, settings))

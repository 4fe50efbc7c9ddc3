"""Detect training documents that contain a benchmark item, whether verbatim, edited or loosely paraphrased.

1. Count the benchmark's words across the corpus. An item's *seeds* are its rare n-grams: those whose words are
   unlikely to co-occur by chance and that appear in few other items. Rarity is not based on the n-gram's own count,
   since that would miss the most widely leaked items. A long passage shared by many items is seeded once, from the
   shortest of them. An item shorter than an n-gram is used as a single seed.
2. Join the seeds to every corpus n-gram with a broadcast hash join. Both sides include skip-grams that omit one word
   or every other word, so matches tolerate substitutions, insertions and deletions. A benchmark of any size is
   processed in blocks of bounded size, with one corpus scan per block. No text is shuffled.
3. Align the passage around each cluster of hits with its item using the Smith-Waterman algorithm.

A *word* is a lowercased run of letters and digits, so matching ignores case and punctuation. In scripts without
spaces, such as Chinese, each character is treated as a word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.batches import apply_text_kernel, share, split_batches, text_or_empty
from shoptrail.llm.corpus import content_key, join_decisions
from shoptrail.llm.counting import count_keys
from shoptrail.llm.kernels.alignment import MATCH_SCORE, smith_waterman
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    lists,
    concat_ranges,
    reduce_runs,
    to_struct_array,
)
from shoptrail.llm.kernels.scripts import split_unspaced_scripts
from shoptrail.llm.kernels.words import Words, split_lowercase_words
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

# Smoothing term added to the corpus word total, so that words in a tiny corpus do not all appear common.
_PRIOR_WORDS = 100_000
_FILTER_SLOTS = 1 << 20
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_MATCHES_SCHEMA = "doc_id long, content_key long, item_id long, start long, end long, score long, similarity double"


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for seed selection and alignment scoring.

    A seed has ``seed_words`` words whose corpus frequencies multiply to at most ``max_chance``, and occurs in at most
    ``max_items`` items. An item's ``min_seeds`` rarest n-grams are always seeds. Text shared by more than ``max_items``
    items is treated as a template, unless it spans at least ``passage_words`` words, in which case it is a shared
    passage and is seeded from one of those items.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. It is a match if it scores
    at least as much as a verbatim copy of ``min_share`` of the item. However, ``sure_words`` words always suffice, and
    fewer than ``min_words`` suffice only if they are the entire item. For these two thresholds, several characters of
    a script without spaces count as one word. Items are processed in blocks of about ``block_words`` words.

    An item shorter than a seed matches a text that consists only of that item. Within longer texts it matches only if
    it is as rare as a seed, or is expected to occur in the corpus by chance at most ``chance_matches`` times.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 10
    min_seeds: int = 4
    min_share: float = 0.4
    min_words: int = 8
    sure_words: int = 13
    block_words: int = 500_000
    passage_words: int = 25
    chance_matches: int = 10

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the word offsets of each n-gram shape: contiguous, with one gap, and every other word."""
        size = self.seed_words
        gapped = [
            (*range(gap), *range(gap + 1, size + 1)) for gap in range(size, 0, -1)
        ]
        return list(dict.fromkeys([*gapped, tuple(range(0, 2 * size, 2))]))

    def least_score(self, length: int, word_count: float) -> float:
        """Return the minimum match score for an item of ``length`` tokens, equivalent to ``word_count`` words."""
        scale = length / word_count
        return MATCH_SCORE * min(
            length,
            self.sure_words * scale,
            max(self.min_words * scale, self.min_share * length),
        )


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    return split_unspaced_scripts(split_lowercase_words(texts, digits=True))


def _hash_items(texts: pa.Array) -> pa.StructArray:
    words, word_counts = _tokenize(texts)
    return to_struct_array(
        words=lists(words.hashes().view(np.int64), words.bounds), real_words=word_counts
    )


def _hash_ngrams(hashes: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Hash the words at the ``shape`` offsets from each valid start position. The hash does not encode the offsets."""
    count = max(len(hashes) - shape[-1], 0)
    return reduce(
        lambda acc, word: acc * _HASH_MULTIPLIER + word,
        (hashes[offset : offset + count] for offset in shape),
    )


def _count_corpus_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count each benchmark ``word`` in the corpus. A fixed-size hash filter maps most other words to a single key."""
    slots = (
        items.select(explode("words").alias("word"))
        .select(pmod("word", lit(_FILTER_SLOTS)))
        .distinct()
    )
    slot_mask = np.zeros(_FILTER_SLOTS, bool)
    slot_mask[slots.toArrow()[0].to_numpy()] = True
    broadcast_mask = share(docs.sparkSession, slot_mask)

    def extract_keys(batch: pa.RecordBatch) -> pa.Table:
        word_hashes = _tokenize(batch["text"])[0].hashes().view(np.int64)
        return pa.table(
            {
                "word": word_hashes
                * broadcast_mask.value[word_hashes & (_FILTER_SLOTS - 1)]
            }
        )

    return count_keys(docs.select(text_or_empty()), extract_keys, "word long")


def _select_shared_passage_seeds(
    shared_ngrams: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the ``item``, ``position`` and ``shape`` of the seeds in long runs of ``shared_ngrams``.

    Each seed is assigned only to the shortest item containing it in such a run, since a quotation of the passage
    is most similar to that item.
    """
    run_id = col("position") - row_number().over(
        Window.partitionBy("item", "shape").orderBy("position")
    )
    run_window = Window.partitionBy("item", "shape", "run")
    is_passage = (
        F.count("*").over(run_window) + array_max("shape") >= rules.passage_words
    )
    is_rarest = (
        row_number().over(run_window.orderBy("log_chance", "position"))
        <= rules.min_seeds
    )
    is_seed = is_passage & (is_rarest | (col("log_chance") <= log(rules.max_chance)))
    passage_seeds = (
        shared_ngrams.withColumn("run", run_id)
        .withColumn("seed", is_seed)
        .where("seed")
    )

    sort_key = struct(
        F.size("words"), isnull("item_id"), "item_id", xxhash64("words")
    ).alias("order")
    candidates = passage_seeds.join(items.select("item", sort_key), "item")
    first_seed = min_by(
        struct("item", "position", "shape"), struct("order", "position", "shape")
    ).alias("first")
    return candidates.groupBy("ngram").agg(first_seed).select("first.*")


def _build_ngrams(words: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute the hash and log probability (``log_chance``) of every item n-gram, by ``position`` and ``shape``."""
    shapes, shape = rules.shapes(), col("shape")
    window = (
        Window.partitionBy("item").orderBy("position").rowsBetween(0, shapes[-1][-1])
    )
    ngram_words = transform(shape, lambda offset: col("ahead")[offset])
    log_prob = aggregate(
        ngram_words["log_share"], lit(0.0), lambda acc, x: acc + x
    ).alias("log_chance")
    return (
        words.select(
            "item",
            "position",
            collect_list(struct("word", "log_share")).over(window).alias("ahead"),
        )
        .withColumn(
            "shape", explode(array(*(lit(list(offsets)) for offsets in shapes)))
        )
        .where(array_max(shape) < F.size("ahead"))
        .select(
            "item",
            "position",
            shape,
            xxhash64(ngram_words["word"]).alias("ngram"),
            log_prob,
        )
    )


def _build_seeded_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Materialize the deduplicated items with their hashed ``words``, their ``seeds``, and a ``common`` flag for
    items that are too frequent to match within a longer text.
    """
    hashed = apply_text_kernel(
        _hash_items, "words array<long>, real_words double"
    ).alias("hashed")
    by_words = (
        benchmark.select("item_id", hashed)
        .select("item_id", "hashed.*")
        .groupBy("words", "real_words")
    )
    distinct_items = by_words.agg(F.min("item_id").cast("long").alias("item_id"))
    items = materialize_temp(
        distinct_items.withColumn("item", monotonically_increasing_id())
    )

    counts = materialize_temp(_count_corpus_words(docs, items))
    total = _PRIOR_WORDS + (counts.agg(F.sum("n")).first()[0] or 0)
    words = items.select(
        "item",
        F.size("words").alias("length"),
        posexplode("words").alias("position", "word"),
    )
    words = lookup_join(words, counts, ["word"], "left").withColumn(
        "log_share", F.log((zeroifnull("n") + 1) / total)
    )
    ngrams = materialize_temp(_build_ngrams(words, rules))
    template_flags = ngrams.groupBy("ngram").agg(
        (count_distinct("item") > rules.max_items).alias("template")
    )

    rarity_rank = row_number().over(
        Window.partitionBy("item", "shape").orderBy(
            "template", "log_chance", "position"
        )
    )
    is_rarest = (array_max("shape") < rules.seed_words) & (
        rarity_rank <= rules.min_seeds
    )
    is_rare = ~col("template") & (col("log_chance") <= log(rules.max_chance))
    flagged = lookup_join(ngrams, template_flags, ["ngram"])
    item_seeds = (
        flagged.withColumn("seed", is_rare | is_rarest)
        .where("seed")
        .select("item", "position", "shape")
    )
    shared_seeds = _select_shared_passage_seeds(flagged.where("template"), items, rules)

    is_common = F.sum("log_share") > log(
        max(rules.max_chance, (rules.chance_matches + 1) / total)
    )
    seed_aggs = F.min("position").alias("position"), sequence(
        lit(0), F.max("position")
    ).alias("shape")
    short_seeds = (
        words.where(col("length") < rules.seed_words)
        .groupBy("item")
        .agg(*seed_aggs, is_common.alias("common"))
    )
    seeds = (
        item_seeds.union(shared_seeds)
        .withColumn("common", lit(False))
        .union(short_seeds)
        .groupBy("item", "common")
    )
    return materialize_temp(
        seeds.agg(collect_set(struct("position", "shape")).alias("seeds")).join(
            items, "item"
        )
    )


class _SeedIndex:
    """An inverted index from each seed to its occurrences in a block of benchmark items."""

    def __init__(self, items: pa.Table, rules: ContaminationRules):
        words = items["words"].combine_chunks()
        seeds = items["seeds"].combine_chunks()
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        self._real_words = items["real_words"].to_numpy()
        self._common = items["common"].to_numpy()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._lengths = words.value_lengths().to_numpy()
        self._bounds = counts_to_bounds(self._lengths)
        short_lengths = np.unique(self._lengths[self._lengths < rules.seed_words])
        self._shapes = rules.shapes() + [
            tuple(range(length)) for length in short_lengths
        ]

        item_idx, (position, shapes) = (
            seeds.value_parent_indices().to_numpy(),
            seeds.flatten().flatten(),
        )
        position = position.to_numpy()
        sizes = shapes.value_lengths().to_numpy()
        offsets = shapes.flatten().to_numpy()
        masks = reduce_runs(np.add, 1 << offsets, counts_to_bounds(sizes))
        hashes = np.empty(len(item_idx), np.uint64)
        for shape in self._shapes:
            has_shape = masks == sum(1 << offset for offset in shape)
            hashes[has_shape] = _hash_ngrams(self._words, shape)[
                self._bounds[item_idx[has_shape]] + position[has_shape]
            ]
        order = np.argsort(hashes)
        self._seed_bounds = find_run_bounds(hashes[order])
        self._seeds = pd.Index(hashes[order][self._seed_bounds[:-1]])
        self._seed_items = item_idx[order].astype(np.int32)
        self._seed_positions = position[order]

    def _hits(
        self, hashes: np.ndarray, bounds: np.ndarray, shape: Sequence[int]
    ) -> np.ndarray:
        """Return the position and seed index of each n-gram of the given shape that matches a seed."""
        seed_idx = self._seeds.get_indexer(_hash_ngrams(hashes, shape))
        hit_pos = np.flatnonzero(seed_idx >= 0)
        hit_pos = hit_pos[
            hit_pos + shape[-1] < bounds[np.searchsorted(bounds, hit_pos, "right")]
        ]
        return np.stack([hit_pos, seed_idx[hit_pos]])

    def _passages(self, hashes: np.ndarray, bounds: np.ndarray) -> list[list[int]]:
        """Return the document index, item index and word range of each hit cluster, padded to allow for insertions."""
        hit_pos, seed_idx = np.concatenate(
            [self._hits(hashes, bounds, shape) for shape in self._shapes], axis=1
        )
        first = self._seed_bounds[seed_idx]
        counts = self._seed_bounds[seed_idx + 1] - first
        hit_pos = np.repeat(hit_pos, counts)
        occurrence_idx = concat_ranges(first, counts)

        doc_idx = np.searchsorted(bounds, hit_pos, "right") - 1
        item_idx = self._seed_items[occurrence_idx]
        is_eligible = ~self._common[item_idx] | (
            np.diff(bounds)[doc_idx] == self._lengths[item_idx]
        )
        candidates = np.stack(
            [doc_idx, item_idx, hit_pos - self._seed_positions[occurrence_idx]]
        )
        doc_idx, item_idx, start = np.unique(candidates[:, is_eligible], axis=1)
        length = self._lengths[item_idx]
        cluster_bounds = find_run_bounds(
            doc_idx, item_idx, np.cumsum(np.diff(start, prepend=0) > length // 2)
        )
        first = cluster_bounds[:-1]
        last = cluster_bounds[1:] - 1
        low = np.maximum(start - length // 2, bounds[doc_idx])[first]
        high = np.minimum(start + length + length // 2, bounds[doc_idx + 1])[last]
        return np.stack([doc_idx[first], item_idx[first], low, high], axis=1).tolist()

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the alignments that meet the score threshold."""
        words, _ = _tokenize(batch["text"])
        hashes, match_rows = words.hashes(), []
        for doc_idx, item_idx, low, high in self._passages(hashes, words.bounds):
            item_hashes = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ]
            score, start, end = smith_waterman(item_hashes, hashes[low:high])
            if score >= self._rules.least_score(
                len(item_hashes), self._real_words[item_idx]
            ):
                match_rows.append(
                    (
                        doc_idx,
                        item_idx,
                        *words.character_span(doc_idx, low + start, low + end - 1),
                        score,
                    )
                )
        doc_idx, item_idx, start, end, score = (
            np.array(match_rows, np.int64).reshape(-1, 5).T
        )
        keys = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "content_key": batch["content_key"].take(doc_idx),
        }
        scores = {
            "score": score,
            "similarity": score / (MATCH_SCORE * self._lengths[item_idx]),
        }
        return pa.record_batch(
            {
                **keys,
                "item_id": self._item_ids.take(item_idx),
                "start": start,
                "end": end,
                **scores,
            }
        )


def _search_block(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    broadcast_index = share(docs.sparkSession, _SeedIndex(items.toArrow(), rules))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(broadcast_index.value.matches, split_batches(batches))

    texts = docs.select(
        col("doc_id").cast("long"),
        content_key(docs).alias("content_key"),
        text_or_empty(),
    )
    matches = materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    broadcast_index.destroy()
    return matches


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as materialize_temp:
        items = _build_seeded_items(docs, benchmark, rules, materialize_temp)
        num_blocks = ceil(
            (items.agg(F.sum(F.size("words"))).first()[0] or 1) / rules.block_words
        )
        block_id = pmod(xxhash64("words"), lit(num_blocks))
        block_matches = [
            _search_block(docs, items.where(block_id == i), rules)
            for i in range(num_blocks)
        ]
    return reduce(DataFrame.union, block_matches)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per match between a document and a benchmark item.

    Code points ``start`` to ``end`` (exclusive) of ``doc_id`` align with ``item_id`` with the given ``score``.
    ``similarity`` is that score divided by the score of a verbatim copy. ``benchmark`` needs ``item_id`` and ``text``.

    Null texts, texts and items without words, and empty tables produce no matches. Texts are searched without
    truncation. Items with identical words are reported under their lowest id, and duplicate rows are reported once.
    Null ids are preserved.
    """
    return _find_matches(docs, benchmark, rules).drop("content_key").distinct()


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return a ``contaminated`` flag for every row, with the ``item_id`` and ``similarity`` of its best match.

    Matching follows :func:`find_benchmark_matches`, and ties are broken by the lowest item id. Clean rows have a null
    item id and similarity 0. With an empty benchmark, all rows are clean.
    """
    sort_key = struct(-col("similarity"), isnull("item_id"), "item_id")
    by_doc = _find_matches(docs, benchmark, rules).groupBy("doc_id", "content_key")
    best = by_doc.agg(
        F.min(sort_key)["item_id"].alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    similarity = col("similarity")
    doc_keys = docs.select("doc_id", content_key(docs).alias("content_key"))
    join_cond = doc_keys["doc_id"].eqNullSafe(best["doc_id"]) & (
        doc_keys["content_key"] == best["content_key"]
    )
    report_cols = (
        similarity.isNotNull().alias("contaminated"),
        "item_id",
        zeroifnull(similarity).alias("similarity"),
    )
    return doc_keys.join(best, join_cond, "left").select(
        doc_keys["doc_id"], *report_cols
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows that have a match in :func:`find_benchmark_matches`, preserving all columns."""
    return join_decisions(
        docs,
        _find_matches(docs, benchmark, rules).select("doc_id", "content_key"),
        "left_anti",
    )

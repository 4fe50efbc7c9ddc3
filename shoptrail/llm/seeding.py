"""Joins each seed in a corpus to its *source*, the lowest-numbered document that contains it.

Texts are ordered by ``number``. A passage in a million documents therefore produces a million matches rather than a
quadratic number. However common a seed is, no single task receives all its occurrences: each task pre-aggregates to its
lowest-numbered document, and the join key is salted in proportion to the seed's document count.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
)

from shoptrail.llm.batches import share, split_batches, text_or_empty
from shoptrail.llm.counting import find_count_threshold
from shoptrail.llm.kernels.arrays import mix64
from shoptrail.llm.kernels.seeds import (
    SEED_WINDOW,
    generate_long_seeds,
    select_short_seeds,
)
from shoptrail.llm.kernels.words import Words, split_words
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.skew import shuffle_partitions
from shoptrail.storage.scratch import MaterializeFn

# A seed gets one salt per this many documents. At most HOT_SEEDS seeds get several; AQE splits any others.
DOCUMENTS_PER_SALT = 500
HOT_SEEDS = 1_000_000

# Blocked Bloom filter: a hash's low bits select a 64-bit slot, and each further group of six selects a bit in it.
FEWEST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 22
_FILTER_SHIFTS = range(24, 48, 6)
_BLOCK_SLOTS = 1 << 14

# This many seeds per slot gives a false positive rate of about 3%.
SEEDS_PER_SLOT = 8

# Maps the words of a batch of texts to seed positions, along with their ``seed`` column and any extra columns.
Seeder = Callable[[Words], tuple[np.ndarray, dict[str, np.ndarray]]]


def _build_bitmap_block(slots: pa.Table) -> pa.Table:
    bits, (blocks, offsets) = np.zeros(_BLOCK_SLOTS, np.int64), np.divmod(
        slots["slot"].to_numpy(), _BLOCK_SLOTS
    )
    bits[offsets] = slots["bits"].to_numpy()
    return pa.table({"block": blocks[:1], "bits": [bits.tobytes()]})


class _SeedFilter:
    """Bloom filter that drops most seeds absent from a materialized table before they become rows. It scales with the
    table, from 8 to 32 MB. If it still saturates, more false positives are shuffled, but the result is unchanged.
    """

    def __init__(self, table: DataFrame):
        n_slots = min(
            max(1 << (table.count() // SEEDS_PER_SLOT).bit_length(), FEWEST_SLOTS),
            MOST_SLOTS,
        )
        bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
                for shift in _FILTER_SHIFTS
            )
        )
        slots = table.groupBy(pmod("seed", lit(n_slots)).alias("slot")).agg(
            bit_or(bits).alias("bits")
        )
        blocks = slots.groupBy(floor(col("slot") / _BLOCK_SLOTS)).applyInArrow(
            _build_bitmap_block, "block long, bits binary"
        )
        bitmap = np.zeros(n_slots, np.int64)
        for block, block_bits in blocks.collect():
            bitmap.reshape(-1, _BLOCK_SLOTS)[block] = np.frombuffer(
                block_bits, np.int64
            )
        self._slots = share(table.sparkSession, bitmap)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the table."""
        slot_bits = self._slots.value.take(seeds & (len(self._slots.value) - 1))
        first_shift, *other_shifts = _FILTER_SHIFTS
        indices = np.flatnonzero(
            (slot_bits >> (seeds >> first_shift & 63) & 1).astype(bool)
        )
        for shift in other_shifts:
            indices = indices.compress(
                (slot_bits[indices] >> (seeds[indices] >> shift & 63) & 1).astype(bool)
            )
        return indices


def _extract_seed_occurrences(
    texts: DataFrame, seeder: Seeder, extra_schema: str = ""
) -> DataFrame:
    def extract_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            starts, columns = seeder(words)
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            positions = (starts - words.bounds[text_indices]).astype(np.int32)
            yield pa.record_batch(
                {
                    "number": batch["number"].take(text_indices),
                    "position": positions,
                    **columns,
                }
            )

    schema = f"number long, position int, seed long{extra_schema}"
    return texts.select("number", text_or_empty()).mapInArrow(extract_seeds, schema)


def _find_seed_sources(texts: DataFrame, seeder: Seeder) -> DataFrame:
    """Return each seed shared by ``n`` >= 2 documents, with its lowest-numbered ``holder`` and first position there."""

    def deduplicate_per_text(words: Words) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        starts, columns = seeder(words)
        text_hashes = mix64(
            np.searchsorted(words.bounds, starts, "right").view(np.uint64)
        ).view(np.int64)
        is_first = ~pd.Index(columns["seed"] + text_hashes).duplicated()
        return starts[is_first], {"seed": columns["seed"][is_first]}

    source_aggs = F.min("number").alias("holder"), min_by("position", "number").alias(
        "held_at"
    )
    return (
        _extract_seed_occurrences(texts, deduplicate_per_text)
        .groupBy("seed")
        .agg(*source_aggs, count("*").alias("n"))
        .where("n > 1")
    )


def _join_seed_sources(occurrences: DataFrame, sources: DataFrame) -> DataFrame:
    """Join seed occurrences to their materialized sources, keeping those whose source is a lower-numbered document."""
    salts = least(
        F.ceil(col("n") / DOCUMENTS_PER_SALT), lit(8 * shuffle_partitions(sources))
    ).cast("int")
    is_hot = col("n") >= max(
        find_count_threshold(sources, HOT_SEEDS), DOCUMENTS_PER_SALT + 1
    )
    hot_seeds = broadcast(sources.where(is_hot).select("seed", salts.alias("salts")))
    n_salts = coalesce("salts", lit(1))
    salted = occurrences.join(hot_seeds, "seed", "left").withColumn(
        "salt", pmod(F.hash("number"), n_salts)
    )
    replicated = sources.join(hot_seeds, "seed", "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = lookup_join(
        salted.drop("salts"), replicated.drop("salts", "n"), ["seed", "salt"]
    )
    return joined.where(col("holder") < col("number")).drop("seed", "salt")


def match_kmers(
    texts: DataFrame, seed_fraction: float, keep: MaterializeFn
) -> DataFrame:
    """Return the ``number`` and ``position`` of every short seed that also occurs in a lower-numbered text, with that
    ``holder``, the position ``held_at`` in it, and the ``stride`` to the text's next seed.

    The texts are scanned twice: once to find the sources, and once to extract the few occurrences that have one.
    """

    def extract_all_seeds(words: Words) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        starts, seeds = select_short_seeds(words, seed_fraction)
        return starts, {"seed": seeds}

    sources = keep(_find_seed_sources(texts, extract_all_seeds))
    bloom_filter = _SeedFilter(sources)

    def extract_shared_seeds(words: Words) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        starts, seeds = select_short_seeds(words, seed_fraction)
        hits = bloom_filter.passing(seeds)
        text_ends = words.bounds[np.searchsorted(words.bounds, starts[hits], "right")]
        strides = (
            np.minimum(np.append(starts, words.bounds[-1])[hits + 1], text_ends)
            - starts[hits]
        )
        return starts[hits], {
            "seed": seeds[hits],
            "stride": strides.clip(max=SEED_WINDOW).astype(np.int32),
        }

    return _join_seed_sources(
        _extract_seed_occurrences(texts, extract_shared_seeds, ", stride int"), sources
    )


def _find_long_seed_sources(
    texts: DataFrame,
    query_seeds: DataFrame,
    passage_words: int,
    part: int,
    n_parts: int,
) -> DataFrame:
    """Find the sources for one partition of the query seeds, partitioned on hash bits the Bloom filter does not use."""
    part_shift = _FILTER_SHIFTS.stop
    bloom_filter = _SeedFilter(
        query_seeds.where(pmod(shiftright("seed", part_shift), lit(n_parts)) == part)
    )

    def extract_candidate_seeds(
        words: Words,
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        starts, seeds = [], []
        for extent, hashes in generate_long_seeds(
            words.hashes().astype("<u4"), words.bounds, passage_words
        ):
            hits = bloom_filter.passing(hashes)
            hits = hits[(hashes[hits] >> part_shift) % n_parts == part]
            starts.append(
                hits[
                    hits + extent
                    <= words.bounds[np.searchsorted(words.bounds, hits, "right")]
                ]
            )
            seeds.append(hashes[starts[-1]])
        return np.concatenate(starts), {"seed": np.concatenate(seeds)}

    return _find_seed_sources(texts, extract_candidate_seeds)


def match_long_seeds(
    texts: DataFrame, query_seeds: DataFrame, passage_words: int, keep: MaterializeFn
) -> DataFrame:
    """Return the materialized long seeds that also occur in a lower-numbered text, with its ``holder`` and ``held_at``.

    Several long seeds start at every word, so a saturated Bloom filter would let many times the corpus size into the
    shuffle. The query seeds are therefore split into partitions that each fit a filter, with one scan of the texts each.
    """
    n_parts = ceil(query_seeds.count() / (MOST_SLOTS * SEEDS_PER_SLOT)) or 1
    sources = (
        keep(_find_long_seed_sources(texts, query_seeds, passage_words, part, n_parts))
        for part in range(n_parts)
    )
    return _join_seed_sources(query_seeds, reduce(DataFrame.union, sources))

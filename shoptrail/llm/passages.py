"""Find and remove passages that are exact or near duplicates of text in a document with a lower id.

1. Join each document's *seeds* (k-mers of a few words) to the lowest-id documents that contain them.
2. Where two seeds match the same source, fetch the surrounding word hashes from both documents.
3. Chain their shared k-mers in order with gap penalties, using a Fenwick tree. Then align the words between and around
   the anchors of each chain.
4. The lowest-id documents containing a passage's seeds may each have only a fragment of it, or match a seed by chance.
   So every span that is dense with matched seeds but still uncovered is reseeded with *long seeds* that no fragment
   contains: pairs of distant k-mers, and full windows of the minimum passage length. These skip any number of fragments
   and match the next document with a longer overlap, for which steps 2 and 3 are repeated.

The search never shuffles text. A *word* is a run of characters other than ASCII whitespace, compared exactly.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    split_batches,
    slice_by_bytes,
    text_or_empty,
    align_batches_to_groups,
)
from shoptrail.llm.corpus import content_key
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    lists,
    pack,
    concat_ranges,
    reduce_runs,
    to_struct_array,
)
from shoptrail.llm.kernels.chaining import (
    Passage,
    align_passages,
    count_common_words,
    extend_alignment,
)
from shoptrail.llm.kernels.seeds import (
    FEWEST_WORDS,
    MOST_WORDS,
    SEED_WINDOW,
    generate_long_seeds,
)
from shoptrail.llm.kernels.words import ngram_starts, split_words
from shoptrail.llm.regions import (
    REGION_KEYS,
    cluster_matches,
    fetch_excerpts,
    with_seeded_spans,
)
from shoptrail.llm.seeding import match_kmers, match_long_seeds
from shoptrail.operators.joins import lookup_join
from shoptrail.session import changed_settings
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_matches",
    "content_key",
)
_PASSAGES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PASSAGE_COLUMNS]))
_ALIGNED_SCHEMA = f"""
    passages array<struct<{", ".join(f"{name}: long" for name in _PASSAGE_COLUMNS)}>>,
    unsettled array<struct<number: long, position: int, seed: long, is_window: boolean>>
"""

# Each step materializes its result, but Spark would otherwise keep its shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A passage has at least ``min_words`` words, of which at least ``min_matches`` match its source, with no gap longer
    than ``max_gap`` words. ``gap_cost`` is the chaining penalty per word skipped on either side.

    ``seed_share`` is the fraction of k-mers sampled as seeds, consistently across documents. Extra seeds are added
    wherever eight words would have none. A passage is extended up to ``reach`` words beyond its outermost seeds.
    """

    min_words: int = 50
    min_matches: int = 40
    max_gap: int = 16
    gap_cost: float = 0.25
    seed_share: float = 0.4
    reach: int = 64

    def __post_init__(self):
        if min(self.min_words, self.reach) < MOST_WORDS + 2 * SEED_WINDOW:
            raise ValueError(
                f"min_words and reach must be at least {MOST_WORDS + 2 * SEED_WINDOW}"
            )


def _assign_doc_numbers(docs: DataFrame, checkpoint: MaterializeFn) -> DataFrame:
    """Deduplicate rows and assign each a ``number`` in id order. Reuse the ids if they are unique and non-null."""
    doc_id = col("doc_id")
    texts = docs.select(doc_id.cast("long"), "text")
    if (
        texts.groupBy(doc_id)
        .count()
        .where(doc_id.isNull() | (col("count") > 1))
        .isEmpty()
    ):
        return texts.withColumn("number", doc_id)
    sort_keys = doc_id.asc_nulls_last(), content_key(texts)
    sorted_texts = (
        texts.distinct().repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    return checkpoint(sorted_texts.withColumn("number", monotonically_increasing_id()))


class _Region:
    """A range of words in a document, with the duplicate ``passages`` found in it so far."""

    def __init__(self, excerpt: dict, settings: PassageSettings):
        self._own, self._settings = excerpt, settings
        self.number = excerpt["number"]
        self.offset = excerpt["start"]
        self.words = excerpt["words"]
        self.settled = np.zeros(len(self.words), bool)
        self.passages: list[tuple] = []

    def seeded(self, margin: int) -> np.ndarray:
        """Return a boolean mask of the words within ``margin`` words of a seeded span."""
        mask = np.zeros(len(self.words), bool)
        for first, last in self._own["spans"]:
            mask[
                max(first - self.offset - margin, 0) : last
                - self.offset
                + FEWEST_WORDS
                + margin
            ] = True
        return mask

    def _accept(self, passage: Passage, shift: int, source: dict) -> None:
        if (
            passage.end - passage.start >= self._settings.min_words
            and passage.matches >= self._settings.min_matches
        ):
            self.settled[shift + passage.start : shift + passage.end] = True
            target_span = (
                self._own["doc_id"],
                self.offset + shift + passage.start,
                self.offset + shift + passage.end,
            )
            source_span = (
                source["doc_id"],
                source["start"] + passage.source_start,
                source["start"] + passage.source_end,
            )
            self.passages.append(
                (*target_span, *source_span, passage.matches, self._own["content_key"])
            )

    def chain(self, source: dict, seed_words: int) -> None:
        """Align the words around a source's seeds, unless existing passages already cover those seeds."""
        settings = self._settings
        start = source["first"] - self.offset
        end = source["last"] - self.offset + seed_words
        context = slice(max(start - settings.reach, 0), end + settings.reach)
        words = self.words[context]
        source_words = source["words"]
        if (
            not self.settled[start:end].all()
            and count_common_words(words, source_words) >= settings.min_matches
        ):
            for passage in align_passages(
                words,
                source_words,
                self.settled[context],
                settings.gap_cost,
                settings.max_gap,
            ):
                self._accept(passage, context.start, source)

    def extend_windows(self, source: dict) -> None:
        """Extend each uncovered exact-match window into a passage. Chaining can miss these in repetitive text."""
        size = self._settings.min_words
        for position, source_position in source.get("windows", ()):
            start = position - self.offset
            source_start = source_position - source["start"]
            if not self.settled[start : start + size].all():
                sequences = self.words.tolist(), source["words"].tolist()
                window = Passage(
                    start, start + size, source_start, source_start + size, size
                )
                self._accept(
                    extend_alignment(
                        window, sequences, [seq[::-1] for seq in sequences]
                    ),
                    0,
                    source,
                )


def _reassemble_excerpts(rows: Iterable[dict]) -> Iterator[dict]:
    for _, group in groupby(rows, itemgetter("holder", "first")):
        chunks = list(group)
        yield chunks[0] | {
            "words": np.frombuffer(b"".join(chunk["words"] for chunk in chunks), "<u4")
        }


def _find_uncovered_seeds(regions: list[_Region], min_words: int) -> pa.ListArray:
    """Return, per region, the long seeds in its seeded spans that its passages do not fully cover."""
    bounds = counts_to_bounds([len(region.words) for region in regions])
    cum_covered = counts_to_bounds(
        np.concatenate([region.settled for region in regions])
    )
    # An exact duplicate may extend beyond its outermost seeds.
    cum_in_span, cum_near_span = (
        counts_to_bounds(np.concatenate([region.seeded(margin) for region in regions]))
        for margin in (0, SEED_WINDOW + MOST_WORDS - FEWEST_WORDS - 1)
    )
    seed_groups = []
    for width, hashes in generate_long_seeds(
        np.concatenate([region.words for region in regions]), bounds, min_words
    ):
        is_window, (starts, _) = not seed_groups, ngram_starts(bounds, width)
        cum_seeded = cum_near_span if is_window else cum_in_span
        ends = starts + width
        starts = starts[
            (cum_seeded[ends] - cum_seeded[starts] == width)
            & (cum_covered[ends] - cum_covered[starts] < width)
        ]
        seed_groups.append((starts, hashes[starts], np.full(len(starts), is_window)))

    columns = list(map(np.concatenate, zip(*seed_groups, strict=True)))
    starts, seeds, is_window = (
        column[np.argsort(columns[0], kind="stable")] for column in columns
    )
    region_idx = np.searchsorted(bounds, starts, "right") - 1
    doc_number, offset = np.array(
        [(region.number, region.offset) for region in regions], np.int64
    )[region_idx].T
    position = (starts - bounds[region_idx] + offset).astype(np.int32)
    uncovered_seeds = to_struct_array(
        number=doc_number, position=position, seed=seeds, is_window=is_window
    )
    return lists(uncovered_seeds, np.searchsorted(starts, bounds))


def _align_regions(
    batches: Iterable[pa.RecordBatch], seed_words: int, settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(split_batches(batches, "words"), REGION_KEYS):
        regions = []
        for _, rows in groupby(batch.to_pylist(), itemgetter(*REGION_KEYS)):
            target, *sources = _reassemble_excerpts(rows)
            regions.append(region := _Region(target, settings))
            for source in sources:
                region.chain(source, seed_words)
                region.extend_windows(source)
        passages = pa.array([region.passages for region in regions], _PASSAGES_TYPE)
        yield pa.record_batch(
            {
                "passages": passages,
                "unsettled": _find_uncovered_seeds(regions, settings.min_words),
            }
        )


def repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per duplicate passage.

    Words ``start`` to ``end`` of ``doc_id`` duplicate words ``source_start`` to ``source_end`` of the lower
    ``source_doc_id``, with ``n_matches`` matching words. Word offsets are zero-based and end-exclusive.
    ``content_key``, a hash of the text, distinguishes rows that share an id.

    The first occurrence of a passage is only reported as a source, and repeats within a single document are not
    reported. A document's passages may overlap. Candidate sources are tried by descending seed count, then ascending
    id. Null and empty texts have no passages, and long texts are never truncated. Null ids sort last, and rows that
    share an id are ordered by ``content_key``. Rows with the same id and text count as one document. Empty input
    produces empty output.

    Every exact duplicate is covered. A near duplicate is found if two of its seeds resolve to the original, or if half
    of it is seeded and one of its long seeds does.
    """
    min_words = settings.min_words
    reach = settings.reach
    with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF), scratch_tables(
        docs.sparkSession
    ) as checkpoint:
        texts = _assign_doc_numbers(docs, checkpoint)

        def align(clusters: DataFrame, seed_words: int) -> DataFrame:
            excerpts = fetch_excerpts(clusters, texts, seed_words, reach, checkpoint)
            return excerpts.mapInArrow(
                partial(_align_regions, seed_words=seed_words, settings=settings),
                _ALIGNED_SCHEMA,
            )

        matches = with_seeded_spans(
            match_kmers(texts, settings.seed_share, checkpoint), min_words
        )
        first_pass = checkpoint(
            align(
                cluster_matches(matches, FEWEST_WORDS, reach, settings.max_gap).where(
                    "confirmed"
                ),
                FEWEST_WORDS,
            )
        )

        matches = match_long_seeds(
            texts, first_pass.select(inline("unsettled")), min_words, checkpoint
        )
        windows = sort_array(
            collect_list(when(col("is_window"), array("position", "held_at")))
        )
        second_pass = align(
            cluster_matches(
                matches, min_words, reach, settings.max_gap, windows.alias("windows")
            ),
            min_words,
        )
        return materialize(
            first_pass.union(second_pass).select(inline("passages")).distinct()
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = split_words(texts)
    text_idx = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_ends = (
        np.minimum(
            word_starts.take(words.bounds[text_idx] + offsets.to_numpy(), mode="clip"),
            words.byte_bounds[text_idx + 1],
        )
        for offsets in (flat_spans.field("start"), flat_spans.field("end"))
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    return pack(
        words.data[keep_mask],
        counts_to_bounds(reduce_runs(np.add, keep_mask, words.byte_bounds)),
    ).cast(pa.string())


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages and their trailing whitespace from ``text``, preserving all rows and columns.

    Null texts and texts without passages are unchanged. Duplicate rows get the same result, and empty input produces
    empty output.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[rows], spans[rows]) for rows in slice_by_bytes(texts)]
        )

    # Hash the id to get a null-safe join key.
    doc_key = xxhash64(col("doc_id").cast("long")).alias("document")
    spans_by_doc = passages.groupBy(doc_key, "content_key").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    keyed_docs = docs.select(
        doc_key, content_key(docs).alias("content_key"), struct("*").alias("row")
    )
    joined = lookup_join(keyed_docs, spans_by_doc, ["document", "content_key"], "left")
    is_unchanged = isnull("spans") | isnull("row.text")
    text = when(is_unchanged, col("row.text")).otherwise(
        remove_spans_udf(text_or_empty("row.text"), "spans")
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )

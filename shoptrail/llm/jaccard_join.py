"""Self-joins a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no further cost.
2. Nodes that match on a band of their MinHash signatures share an LSH *bucket*.
3. Each node in a hot bucket is verified once, against a central *pivot* and against the group's consensus, and the
   nodes are merged into *families*. Nodes in the same family are never compared, so a group of near-duplicates takes
   linear work.
4. Each bucket is split into *tiles* of bounded size. Each pair of tiles is a *cell* that any task can process. Pairs
   whose tiles both belong to the bucket's largest family are skipped.
5. Within a cell, signatures are compared a few values at a time. A pair is pruned as soon as the posterior
   probability that it reaches the threshold falls below the tolerance (BayesLSH-Lite; Satuluri and
   Parthasarathy, 2012).
6. The texts of the remaining pairs are fetched once per cell, and their exact similarity is computed.
7. Each cell emits link counts and a spanning forest. The connected components of these forests are the classes.

When links are counted, a family contains only texts that are proven to form a clique. When only classes are needed,
it contains all texts connected to the pivot.

There are no false positives, and buckets and candidate lists are never truncated. Pairs are exploded into rows only
in :func:`find_similar_pairs`. Words are split on ASCII whitespace and compared exactly.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shoptrail.functions.logic import sums
from shoptrail.llm.batches import (
    apply_text_kernel,
    split_batches,
    text_or_empty,
    align_batches_to_groups,
)
from shoptrail.llm.corpus import content_key, pick_canonical_row, join_decisions
from shoptrail.llm.kernels import minhash
from shoptrail.llm.kernels.arrays import (
    counts_to_bounds,
    find_run_bounds,
    lists,
    run_indices,
    concat_ranges,
    to_struct_array,
    unpack,
)
from shoptrail.operators.graphs.components import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.storage.files import create_empty_df
from shoptrail.storage.scratch import MaterializeFn, materialize, scratch_tables

_CELL_KEYS = ["bucket", "cell"]
_TEXT_KEYS = ["content_key", "signature_key"]


@dataclass(frozen=True)
class JaccardSettings:
    """Configuration for the Jaccard similarity join.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.
    LSH banding and each of the seven pruning rounds miss a pair at the threshold with a probability of about
    ``tolerance``; the false negative rate is far lower for more similar pairs.

    A tile holds about ``tile_rows`` texts or ``tile_bytes`` bytes, and a bucket with at least ``crowd_rows`` texts is
    treated as hot. These three settings affect only performance, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 3e-6
    tile_rows: int = 512
    tile_bytes: int = 2 << 20
    crowd_rows: int = 16

    def band_size(self) -> int:
        """Return the largest supported band size whose false negative rate is within the tolerance."""
        for size in (6, 4, 3):
            if (1 - self.threshold**size) ** (
                minhash.SIGNATURE_SIZE // size
            ) <= self.tolerance:
                return size
        raise ValueError("No bands can keep to this tolerance at this threshold")

    def tiles(self, num_rows: Column, num_bytes: Column) -> Column:
        """Return the number of tiles needed for the given row count and total size in bytes."""
        return F.least(
            ceil(greatest(num_rows / self.tile_rows, num_bytes / self.tile_bytes)),
            num_rows,
        )


def _compute_signatures(
    docs: DataFrame, settings: JaccardSettings, checkpoint: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the join keys of every row, and one node with a MinHash signature per distinct text that has words."""
    signature = apply_text_kernel(
        partial(minhash.signatures, shingle_words=settings.shingle_words), "binary"
    )
    metadata_cols = content_key(docs).alias("content_key"), octet_length("text").alias(
        "bytes"
    )
    doc_signatures = checkpoint(
        docs.select("doc_id", *metadata_cols, signature.alias("signature"))
    )
    distinct_texts = (
        doc_signatures.where(length("signature") > 0)
        .groupBy("content_key", "bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    signature_key = xxhash64("signature").alias("signature_key")
    nodes = checkpoint(
        distinct_texts.select(
            "*", signature_key, monotonically_increasing_id().alias("node")
        )
    )
    return doc_signatures.select("doc_id", "content_key", signature_key), nodes


def _assign_lsh_buckets(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per node and non-singleton ``bucket``, with the bucket size as ``rows``.

    The lowest byte of a bucket id is its band index.
    """
    band_size = settings.band_size()
    bucket_ids = [
        shiftleft(xxhash64(substring("signature", 1 + band * band_size, band_size)), 8)
        + band
        for band in range(minhash.SIGNATURE_SIZE // band_size)
    ]
    members = nodes.select("node", "bytes", explode(array(*bucket_ids)).alias("bucket"))
    return lookup_join(
        members,
        members.groupBy("bucket").agg(count("*").alias("rows")).where("rows > 1"),
        ["bucket"],
    )


def _join_texts(
    df: DataFrame, docs: DataFrame, nodes: DataFrame, checkpoint: MaterializeFn
) -> DataFrame:
    """Add each node's ``doc_id``, ``copies`` and ``text`` to ``df``, which should already be materialized."""
    needed_nodes = checkpoint(
        nodes.select("node", "doc_id", "content_key", "copies").join(
            df, "node", "left_semi"
        )
    )
    texts = join_decisions(docs.select("doc_id", "text"), needed_nodes, "inner")
    texts = texts.select(
        "node", needed_nodes["doc_id"].cast("long"), "copies", text_or_empty()
    ).dropDuplicates(["node"])
    return lookup_join(df, texts, ["node"])


def _build_pivot_tiles(
    hot_members: DataFrame, settings: JaccardSettings, checkpoint: MaterializeFn
) -> DataFrame:
    """Hash-partition the nodes of each ``pivot`` into tiles, and replicate the pivot to each of its tiles.

    Texts that are more central to their group fall into larger buckets, so total bucket size measures centrality. A
    node's pivot is the most central node in any of its hot buckets.
    """
    centrality = hot_members.groupBy("node").agg(
        struct(F.sum("rows"), "node").alias("standing")
    )
    centres = (
        hot_members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max("standing").alias("centre"))
    )
    centres_by_node = lookup_join(hot_members, centres, ["bucket"]).groupBy(
        "node", "bytes"
    )
    assignments = checkpoint(
        centres_by_node.agg(F.max("centre")["node"].alias("pivot"))
    )
    tile_counts = assignments.groupBy("pivot").agg(
        settings.tiles(count("*"), F.sum("bytes")).alias("tiles")
    )
    tile_id = pmod(xxhash64("node"), "tiles")
    tiled_nodes = lookup_join(assignments, tile_counts, ["pivot"]).select(
        "pivot", tile_id, "node", lit(False)
    )
    pivots = tile_counts.select(
        "pivot", explode(sequence(lit(0), col("tiles") - 1)), "pivot", lit(True)
    )
    return checkpoint(
        tiled_nodes.union(pivots).toDF("pivot", "tile", "node", "is_pivot")
    )


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Flag whether each node is ``linked`` to its pivot, and add its tile's ``consensus`` if the two are close."""
    for batch in align_batches_to_groups(split_batches(batches), ["pivot", "tile"]):
        for start, end in pairwise(
            find_run_bounds(batch["pivot"].to_numpy(), batch["tile"].to_numpy())
        ):
            shingles = minhash.build_shingle_sets(
                batch["text"][start:end], shingle_words
            )
            indices = np.arange(1, end - start)
            is_linked = (
                minhash.exact_jaccard(
                    shingles, np.stack([np.zeros_like(indices), indices])
                )
                >= threshold
            )
            consensus, is_close = minhash.compare_to_consensus(shingles, threshold)
            members = batch[start + 1 : end].select(["pivot", "node", "copies"])
            results = members.append_column("linked", pa.array(is_linked))
            yield results.append_column(
                "consensus",
                pa.array(np.full_like(indices, consensus), mask=~is_close[1:]),
            )


def _assign_families(
    tiles: DataFrame,
    settings: JaccardSettings,
    count_links: bool,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return each node's ``family`` (a representative node id) and the number of other rows in that family it is
    guaranteed to be linked to. ``tiles`` holds the pivot tiles joined with their texts.
    """
    sorted_tiles = tiles.repartition("pivot", "tile").sortWithinPartitions(
        "pivot", "tile", desc("is_pivot")
    )
    verify = partial(
        _verify_tiles,
        shingle_words=settings.shingle_words,
        threshold=settings.threshold,
    )
    verified = checkpoint(
        sorted_tiles.mapInArrow(
            verify, "pivot long, node long, copies long, linked boolean, consensus long"
        )
    )
    linked_pivot = when(col("linked"), col("pivot"))
    cliques = verified.groupBy("consensus").agg(
        F.min("node").alias("clique"),
        F.sum("copies").alias("clique_rows"),
        F.min(linked_pivot).alias("clique_pivot"),
    )
    family = (
        col("clique")
        if count_links
        else coalesce(linked_pivot, "clique_pivot", "clique")
    )
    linked_rows = (col("clique_rows") - col("copies")).alias("linked_rows")
    members = lookup_join(verified, cliques, ["consensus"], "left").select(
        "node", family.alias("family"), linked_rows
    )
    return checkpoint(members.where(isnotnull("family")))


def _assign_cells(
    members: DataFrame, nodes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Assign each bucket member to a tile and replicate it to that tile's cells. ``family`` may be null.

    The bucket's largest family has exclusive use of the last tiles, which are paired only with the remaining tiles.
    """
    num_rows = col("rows")
    num_bytes = col("bytes")
    main_rows = zeroifnull("main.rows")
    main_bytes = zeroifnull("main.bytes")
    tile_counts = (
        members.groupBy("bucket", "family")
        .agg(count("*").alias("rows"), *sums("bytes"))
        .groupBy("bucket")
        .agg(
            F.max(
                when(isnotnull("family"), struct(num_rows, num_bytes, "family"))
            ).alias("main"),
            *sums("rows", "bytes"),
        )
        .where(num_rows > main_rows)
        .select(
            "bucket",
            col("main.family").alias("main_family"),
            settings.tiles(main_rows, main_bytes).alias("main_tiles"),
            settings.tiles(num_rows - main_rows, num_bytes - main_bytes).alias(
                "other_tiles"
            ),
        )
    )
    in_main = col("family") == col("main_family")
    other_tiles = col("other_tiles")
    node_hash = xxhash64("node")
    tile = col("tile")
    paired_tile = col("met_tile")
    num_tiles = other_tiles + col("main_tiles")
    return (
        lookup_join(members, tile_counts, ["bucket"])
        .join(nodes.select("node", "signature"), "node")
        .withColumn(
            "tile",
            when(in_main, other_tiles + pmod(node_hash, "main_tiles")).otherwise(
                pmod(node_hash, other_tiles)
            ),
        )
        .withColumn(
            "met_tile",
            explode(
                sequence(lit(0), when(in_main, other_tiles).otherwise(num_tiles) - 1)
            ),
        )
        .withColumn(
            "cell", F.least(tile, paired_tile) * num_tiles + greatest(tile, paired_tile)
        )
        .withColumn("family", coalesce("family", "node"))
        .select(
            *_CELL_KEYS,
            "tile",
            (tile == paired_tile).alias("within_tile"),
            "node",
            "family",
            "signature",
        )
    )


def _prune_cells(
    batches: Iterable[pa.RecordBatch], band_size: int, least: list[int]
) -> Iterator[pa.RecordBatch]:
    """Keep the nodes of candidate pairs that survive pruning, listing each pair in its first node's ``partners``."""
    for batch in align_batches_to_groups(
        split_batches(batches, "signature", 1 << 17), _CELL_KEYS
    ):
        bucket, cell, tile, node, family = (
            batch[name].to_numpy() for name in (*_CELL_KEYS, "tile", "node", "family")
        )
        group_bounds = find_run_bounds(bucket, cell), find_run_bounds(
            bucket, cell, tile
        )
        cell_end, tile_end = (
            np.repeat(bounds[1:], np.diff(bounds)) for bounds in group_bounds
        )
        pair_start = np.where(
            batch["within_tile"].to_numpy(False), np.arange(1, len(batch) + 1), tile_end
        )
        pairs = np.stack(
            [
                run_indices(cell_end - pair_start),
                concat_ranges(pair_start, cell_end - pair_start),
            ]
        )
        pairs = pairs.compress(family[pairs[0]] != family[pairs[1]], axis=1)

        signatures = unpack(batch["signature"])[0].reshape(len(batch), -1)
        pairs = minhash.prune_candidate_pairs(
            signatures,
            least,
            minhash.first_meetings(signatures, bucket & 0xFF, band_size, pairs),
        )
        partners = lists(
            node[pairs[1]],
            counts_to_bounds(np.bincount(pairs[0], minlength=len(batch))),
        )
        is_candidate = np.bincount(pairs.ravel(), minlength=len(batch)) > 0
        yield batch.select([*_CELL_KEYS, "node"]).append_column(
            "partners", partners
        ).filter(is_candidate)


def _verify_cells(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs with exact Jaccard similarity.

    For each linked node, emit its linked row count, the lowest node id in its component, and its outgoing links.
    """
    for batch in align_batches_to_groups(split_batches(batches), _CELL_KEYS):
        nodes, first_indices, inverse = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        node_rows = batch.take(first_indices)
        partners = batch["partners"]
        left = np.repeat(inverse, partners.value_lengths().to_numpy())
        pairs = np.stack([left, np.searchsorted(nodes, partners.flatten().to_numpy())])[
            :, np.argsort(left)
        ]
        jaccard = minhash.exact_jaccard(
            minhash.build_shingle_sets(node_rows["text"], shingle_words), pairs
        )
        pairs = pairs[:, jaccard >= threshold]
        jaccard = jaccard[jaccard >= threshold]

        linked_rows = np.zeros(len(nodes), np.int64)
        np.add.at(
            linked_rows,
            pairs.ravel(),
            node_rows["copies"].to_numpy()[pairs[::-1].ravel()],
        )
        links = to_struct_array(
            other_id=node_rows["doc_id"].take(pairs[1]), jaccard=jaccard
        )
        columns = {
            "node": nodes,
            "doc_id": node_rows["doc_id"],
            "linked_rows": linked_rows,
            "root": nodes[minhash.find_connected_components(len(nodes), pairs)],
            "links": lists(links, np.searchsorted(pairs[0], np.arange(len(nodes) + 1))),
        }
        yield pa.record_batch(columns).filter(linked_rows > 0)


def _find_links(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    settings: JaccardSettings,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Find links between nodes that share a bucket but are not in the same family."""
    min_matches = minhash.compute_min_matches(settings.threshold, settings.tolerance)
    cell_members = (
        _assign_cells(members, nodes, settings)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, "tile")
    )
    prune = partial(_prune_cells, band_size=settings.band_size(), least=min_matches)
    candidates = checkpoint(
        cell_members.mapInArrow(
            prune, "bucket long, cell long, node long, partners array<long>"
        )
    )
    cells = (
        _join_texts(candidates, docs, nodes, checkpoint)
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
    )
    return cells.mapInArrow(
        partial(
            _verify_cells,
            shingle_words=settings.shingle_words,
            threshold=settings.threshold,
        ),
        "node long, doc_id long, linked_rows long, root long, links array<struct<other_id: long, jaccard: double>>",
    )


def _build_link_forest(
    docs: DataFrame,
    nodes: DataFrame,
    settings: JaccardSettings,
    count_links: bool,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return materialized ``node`` to ``root`` edges, each with a partial count of the node's ``linked_rows``."""
    members = checkpoint(_assign_lsh_buckets(nodes, settings))
    families = create_empty_df(
        docs.sparkSession,
        StructType.fromDDL("node long, family long, linked_rows long"),
    )
    if not (hot_members := members.where(col("rows") >= settings.crowd_rows)).isEmpty():
        tiles = _join_texts(
            _build_pivot_tiles(hot_members, settings, checkpoint),
            docs,
            nodes,
            checkpoint,
        )
        families = _assign_families(tiles, settings, count_links, checkpoint)
    cross_family_links = _find_links(
        docs,
        nodes,
        members.join(families.select("node", "family"), "node", "left"),
        settings,
        checkpoint,
    )
    return checkpoint(cross_family_links.select("node", "root", "linked_rows")).union(
        families
    )


def _assign_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Materialize each row's class, its link count if requested, and a ``leads`` flag marking canonical rows."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_keys, nodes = _compute_signatures(docs, settings, checkpoint)
        edges = _build_link_forest(docs, nodes, settings, count_links, checkpoint)
        components = connected_components(
            edges.select(col("node").alias("source"), col("root").alias("target"))
        )
        members = checkpoint(
            nodes.select("node", *_TEXT_KEYS, "doc_id", "copies")
            .join(components, "node", "left")
            .join(
                edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows")),
                "node",
                "left",
            )
            .withColumn("component", coalesce("component", "node"))
        )
        sort_key = struct(isnull("doc_id"), "doc_id", "content_key")
        classes = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        text_classes = lookup_join(members, classes, ["component"]).drop("doc_id")

        leader = col("leader")
        is_leader = col("doc_id").eqNullSafe(leader["doc_id"]) & (
            col("content_key") == leader["content_key"]
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked_rows")
        return materialize(
            lookup_join(doc_keys, text_classes, _TEXT_KEYS, "left").select(
                "doc_id",
                "content_key",
                coalesce(leader["doc_id"], "doc_id").alias("class_id"),
                when(lit(count_links), n_links).alias("n_links"),
                (leader.isNull() | is_leader).alias("leads"),
            )
        )


def similarity_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``class_id``, the lowest id in its connected component, and ``n_links``, the number of other
    rows directly linked to it, including exact duplicates.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words have no links.
    Texts are never truncated, and the threshold is inclusive. Repeated rows count as duplicates of each other. Rows
    with a null id are linked normally; a class containing only such rows has a null id. Empty input produces empty
    output.

    Counting links takes quadratic time for groups whose members differ enough to require pairwise comparison.
    """
    return _assign_duplicate_classes(docs, settings, count_links=True).select(
        "doc_id", "class_id", "n_links"
    )


def duplicate_classes(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Like :func:`similarity_classes`, but omits ``n_links`` to avoid comparing texts that are already connected."""
    return _assign_duplicate_classes(docs, settings, count_links=False).select(
        "doc_id", "class_id"
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every linked pair of distinct texts.

    Each text is identified by its lowest document id.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        _, nodes = _compute_signatures(docs, settings, checkpoint)
        members = checkpoint(_assign_lsh_buckets(nodes, settings)).withColumn(
            "family", lit(None).cast("long")
        )
        pairs = _find_links(docs, nodes, members, settings, checkpoint).select(
            "doc_id", inline("links")
        )
        ids = array_sort(array("doc_id", "other_id"))
        return materialize(
            pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row with the lowest id per class of :func:`duplicate_classes`, preserving all columns.

    Ties on id and text are broken by the sort order of the remaining columns. Rows without words are deduplicated
    only when both id and text match.
    """
    key_counts = (
        _assign_duplicate_classes(docs, settings, count_links=False)
        .groupBy("doc_id", "content_key", "leads")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    )
    unique_leaders = join_decisions(docs, duplicate_keys, "left_anti")
    if (tied_keys := duplicate_keys.where("leads")).isEmpty():
        return unique_leaders
    tied_rows = join_decisions(docs, tied_keys, "left_semi").select(
        struct("*").alias("row")
    )
    canonical_rows = tied_rows.groupBy("row.doc_id", "row.text").agg(
        pick_canonical_row(col("row")).alias("row")
    )
    return unique_leaders.union(canonical_rows.select("row.*"))

"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one weighted set.
2. The LSH forest is split into buckets (subtries) at the shortest prefixes that a search can reach. Only bucket
   ids are shuffled, and sets that share no bucket need no further comparison.
3. Each remaining set is indexed in its largest (primary) bucket, and probes the primary buckets of the sets it
   shares a bucket with. A text is therefore shuffled a few times, not once per tree or candidate pair.
4. Hot buckets are scanned in linear time for clusters whose members need no pairwise comparison. When links are
   counted, these are the sets so close to the bucket's consensus that all are provably linked. When only classes
   matter, they are the sets that a first pass over each tile already connects, directly or transitively.
5. In tiles of bounded size, the probe side (``visitors``) searches the forest of the build side (``residents``),
   and candidates are verified on their full shingle sets. A tile returns link counts and a spanning forest,
   never the matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotwise.llm.batches import Columns, list_column, map_columns
from lotwise.llm.components import connected_components
from lotwise.llm.lsh_forest import LSHForest
from lotwise.llm.tables import ROW_KEY, deduplicate_by_row_key, row_key, text_or_empty
from lotwise.llm.tiles import assign_tiles, solve_tiles
from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint

# A set with more shingles than this uses proportionally more of a tile's capacity.
_TYPICAL_SHINGLE_COUNT = 2048
# Sets sampled per hot bucket to compute its consensus. Any consensus gives the same result; a good one saves work.
_NUM_REPRESENTATIVES = 15
_LINKS_SCHEMA = f"row {ROW_KEY}, root {ROW_KEY}, links bigint"

# Applies a function to the members and representatives of each hot bucket tile, returning rows in the given schema.
_HotBucketMapper = Callable[[Callable, str], DataFrame]
# Returns each clustered set's ``row``, cluster id (``family``), cluster ``root`` and intra-cluster ``links``.
_ClusterStrategy = Callable[[_HotBucketMapper], DataFrame]


def jaccard_classes(
    docs: DataFrame, forest: LSHForest = LSHForest(), tile_sets: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each input row.

    Two documents are linked if their similarity is at least ``forest.threshold``. ``n_links`` counts the other
    documents that a document is linked to, and ``n_copies`` those with an identical shingle set. ``class_id`` is
    the smallest ``doc_id`` in the connected component.

    A text shorter than one shingle is treated as a single shingle, so null, empty and blank texts are copies of
    each other. A duplicate row counts as a copy. A null ``doc_id`` sorts last, and is the ``class_id`` only if the
    class has no other id. Texts are never truncated; other columns are ignored.
    """
    classes = _compute_classes(docs, forest, tile_sets, _find_cliques)
    return classes.selectExpr(
        "row.doc_id", "root.doc_id AS class_id", "n_links", "copies - 1 AS n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), tile_sets: int = 512
) -> DataFrame:
    """Keep one row for the first document of each ``jaccard_classes`` class, preserving all columns."""
    classes = _compute_classes(
        docs, forest, tile_sets, partial(_find_connected_clusters, tile_sets)
    )
    duplicates = classes.filter("row != root").select("row").distinct()
    return (
        deduplicate_by_row_key(docs)
        .join(duplicates, "row", "left_anti")
        .select("doc.*")
    )


def _compute_classes(
    docs: DataFrame, forest: LSHForest, tile_sets: int, find_clusters: _ClusterStrategy
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    schema = f"row {ROW_KEY}, digest binary, size int, subtries array<bigint>"
    sketches = checkpoint(
        map_columns(texts, partial(_compute_sketches, forest), schema)
    )
    agg_exprs = (
        F.min("row").alias("row"),
        F.count("*").alias("copies"),
        F.first("subtries").alias("subtries"),
    )
    shingle_sets = checkpoint(sketches.groupBy("digest", "size").agg(*agg_exprs))

    links = _compute_links(
        docs, _assign_primary_buckets(shingle_sets), forest, tile_sets, find_clusters
    )
    link_counts = links.groupBy(F.col("row").alias("member")).agg(
        F.sum("links").alias("links")
    )
    components = link_counts.join(
        connected_components(links.select("row", "root")), "member", "left"
    )
    results = (
        shingle_sets.withColumnRenamed("row", "member")
        .join(components, "member", "left")
        .selectExpr(
            "digest",
            "copies",
            "coalesce(root, member) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return skew_join(sketches.select("row", "digest"), results, ["digest"])


def _compute_sketches(forest: LSHForest, rows: pa.Array, texts: pa.Array) -> Columns:
    shingle_sets = [forest.shingles(text) for text in texts.to_pylist()]
    subtries = list_column(
        forest.subtries(shingle_sets).ravel(), [forest.trees] * len(shingle_sets)
    )
    return (
        rows,
        [xxh3_128_digest(shingles) for shingles in shingle_sets],
        [len(shingles) for shingles in shingle_sets],
        subtries,
    )


def _assign_primary_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return the sets that share a bucket, with their ``shared`` buckets and the largest (primary) as ``home``."""
    entries = shingle_sets.select("row", F.explode("subtries").alias("subtrie"))
    shared_buckets = entries.groupBy("subtrie").count().filter("count > 1")
    by_row = skew_join(entries, shared_buckets, ["subtrie"]).groupBy("row")
    assignments = by_row.agg(
        F.max(F.struct("count", "subtrie")).alias("home"),
        F.collect_list("subtrie").alias("shared"),
    )
    return checkpoint(
        assignments.join(shingle_sets.select("row", "size", "copies"), "row")
    )


def _compute_links(
    docs: DataFrame,
    bucketed_sets: DataFrame,
    forest: LSHForest,
    tile_sets: int,
    find_clusters: _ClusterStrategy,
) -> DataFrame:
    """Return partial ``links`` counts for each set, each with a ``root`` that the set is connected to."""
    texts = deduplicate_by_row_key(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).select("row", "doc.text")
    candidate_texts = checkpoint(texts.join(bucketed_sets, "row", "left_semi"))
    tile_fraction = (
        F.greatest(F.col("size") / _TYPICAL_SHINGLE_COUNT, F.lit(1)) / tile_sets
    )

    def map_tiles(
        assignments: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        tiles_by_row = assignments.groupBy("row").agg(
            F.collect_list(F.struct(assignments.drop("row", "group").columns)).alias(
                "seats"
            )
        )
        tiled_texts = candidate_texts.join(tiles_by_row, "row").select(
            "row", "text", F.inline("seats")
        )
        return checkpoint(solve_tiles(tiled_texts, partial(tile_func, forest), schema))

    # Fit all representatives into one probe-side chunk, so that every tile of a hot bucket gets the same ones.
    hot_tiles = assign_tiles(
        _assign_hot_buckets(bucketed_sets, tile_sets),
        "row",
        F.when(F.col("visitor"), 0.5 / _NUM_REPRESENTATIVES).otherwise(tile_fraction),
    )
    clusters = find_clusters(partial(map_tiles, hot_tiles))
    comparisons = _plan_comparisons(
        bucketed_sets.join(clusters.select("row", "family"), "row", "left")
    )
    return map_tiles(
        assign_tiles(comparisons, "row", tile_fraction), _link_tile, _LINKS_SCHEMA
    ).unionByName(clusters.drop("family"))


def _assign_hot_buckets(bucketed_sets: DataFrame, tile_sets: int) -> DataFrame:
    """Assign each set to the largest primary bucket it probes, if that exceeds a tile, and sample representatives."""
    entries = bucketed_sets.select("*", F.explode("shared").alias("subtrie")).drop(
        "shared"
    )
    hot_buckets = (
        entries.filter(F.col("home.count") > tile_sets)
        .groupBy("subtrie")
        .agg(F.max("home").alias("largest"))
    )
    by_row = skew_join(entries, hot_buckets, ["subtrie"]).groupBy(
        "row", "size", "copies"
    )
    members = checkpoint(by_row.agg(F.max("largest").alias("group")))
    sampled = members.filter(
        F.pmod(F.xxhash64("row"), "group.count") < 4 * _NUM_REPRESENTATIVES
    )
    row_num = F.row_number().over(Window.partitionBy("group").orderBy("row"))
    representatives = checkpoint(
        sampled.withColumn("turn", row_num)
        .filter(F.col("turn") <= _NUM_REPRESENTATIVES)
        .drop("turn")
    )
    return members.withColumn("visitor", F.lit(False)).union(
        representatives.withColumn("visitor", F.lit(True))
    )


def _find_cliques(in_crowds: _HotBucketMapper) -> DataFrame:
    """Find clusters in which every pair of sets is linked, so links can be counted without comparing pairs."""
    members = in_crowds(
        _find_consensus_clique, f"row {ROW_KEY}, copies bigint, family bigint"
    )
    totals = members.groupBy("family").agg(
        F.min("row").alias("root"), F.sum("copies").alias("total")
    )
    return skew_join(members, totals, ["family"]).selectExpr(
        "row", "family", "root", "total - copies AS links"
    )


def _find_connected_clusters(tile_sets: int, in_crowds: _HotBucketMapper) -> DataFrame:
    """Find clusters connected by verified links. Further internal links cannot change a class and are not counted.

    Each cluster is probed separately, so one smaller than a tile would add more probes than it saves.
    """
    components = connected_components(
        in_crowds(_link_hot_bucket, _LINKS_SCHEMA).select("row", "root")
    )
    roots = checkpoint(
        components.groupBy("root")
        .count()
        .filter(F.col("count") >= tile_sets)
        .select("root")
    )
    members = skew_join(components, roots, ["root"]).unionByName(
        roots.withColumn("member", F.col("root"))
    )
    return members.selectExpr(
        "member AS row",
        "xxhash64(root) AS family",
        "root",
        "CAST(NULL AS bigint) AS links",
    )


def _link_hot_bucket(
    forest: LSHForest, members: pa.RecordBatch, voters: pa.RecordBatch
) -> Columns:
    """Self-join the sets of one tile. The representatives (``voters``) are in every tile and so connect them."""
    combined = pa.concat_batches([members, voters])
    return _link_tile(
        forest,
        combined,
        combined.append_column("at_home", pa.repeat(True, len(combined))),
    )


def _find_consensus_clique(
    forest: LSHForest, members: pa.RecordBatch, voters: pa.RecordBatch
) -> Columns:
    """Return the members that form a clique around the consensus: the shingles in a majority of ``voters``.

    Two sets that together miss m of these c shingles and add a others have a similarity of at least
    (c - m) / (c + a). This meets the threshold t if each set's contribution to m + t * a is below (1 - t) * c / 2.
    """
    sampled_shingles = np.concatenate(
        [forest.shingles(text) for text in voters["text"].to_pylist()]
    )
    shingles, counts = np.unique(sampled_shingles, return_counts=True)
    consensus = shingles[2 * counts > len(voters)]

    def is_near_consensus(text: str) -> bool:
        text_shingles = forest.shingles(text)
        overlap = len(np.intersect1d(text_shingles, consensus, assume_unique=True))
        deviation = (
            len(consensus) - overlap + forest.threshold * (len(text_shingles) - overlap)
        )
        return deviation + 1e-6 < (1 - forest.threshold) * len(consensus) / 2

    clique = members.filter(
        pa.array(map(is_near_consensus, members["text"].to_pylist()))
    )
    return (
        clique["row"],
        clique["copies"],
        clique["tile"].field("group").field("subtrie"),
    )


def _plan_comparisons(bucketed_sets: DataFrame) -> DataFrame:
    """Assign each set to its build-side group and to the groups it must probe.

    A set probes groups outside its cluster whose primary bucket is at least as large as its own.
    """
    keyed_sets = checkpoint(bucketed_sets.withColumn("own", F.struct("home", "family")))
    entries = keyed_sets.select(
        "row", "size", "copies", "own", F.explode("shared").alias("subtrie")
    )
    build_groups = entries.select("subtrie", F.col("own").alias("group")).distinct()
    should_probe = F.expr(
        "group.home >= own.home AND (group.family = own.family) IS NOT TRUE"
    )
    probes = (
        skew_join(entries, build_groups, ["subtrie"])
        .filter(should_probe)
        .withColumn("at_home", F.expr("group.home = own.home"))
    )
    probe_side = probes.selectExpr(
        "row", "size", "copies", "group", "true AS visitor", "at_home"
    )
    build_side = keyed_sets.selectExpr(
        "row", "size", "copies", "own AS group", "false AS visitor", "true AS at_home"
    )
    return checkpoint(probe_side.distinct()).unionByName(build_side)


def _link_tile(
    forest: LSHForest, residents: pa.RecordBatch, visitors: pa.RecordBatch
) -> Columns:
    """Return the row key, component root and weighted link count of each linked set in a tile."""
    rows = pa.concat_arrays([residents["row"], visitors["row"]])
    key_fields = np.column_stack(
        [field.cast(pa.int64()).fill_null(0) for field in rows.flatten()]
    )
    _, first_idx, ranks = np.unique(
        key_fields, axis=0, return_index=True, return_inverse=True
    )
    build_ranks = ranks[: len(residents)]
    probe_ranks = ranks[len(residents) :]
    texts = pa.concat_arrays([residents["text"], visitors["text"]]).take(first_idx)
    shingle_sets = [forest.shingles(text) for text in texts.to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = forest.labels(shingle_sets)

    build_sizes = sizes[build_ranks]
    probe_sizes = sizes[probe_ranks, None]
    # Sets with the same primary bucket appear on both sides, so keep only one ordering of each pair.
    is_unique_pair = ~visitors["at_home"].to_numpy(zero_copy_only=False)[:, None] | (
        probe_ranks[:, None] > build_ranks
    )
    eligible = is_unique_pair & (
        np.minimum(build_sizes, probe_sizes) / np.maximum(build_sizes, probe_sizes)
        >= forest.threshold
    )
    candidates = forest.search(labels[build_ranks], labels[probe_ranks], eligible)
    overlaps = _intersection_sizes(
        [shingle_sets[i] for i in build_ranks],
        [shingle_sets[i] for i in probe_ranks],
        candidates,
    )
    probe_idx, build_idx = np.nonzero(
        overlaps / (build_sizes + probe_sizes - overlaps) >= forest.threshold
    )

    link_counts = np.zeros(len(shingle_sets), np.int64)
    np.add.at(
        link_counts, probe_ranks[probe_idx], residents["copies"].to_numpy()[build_idx]
    )
    np.add.at(
        link_counts, build_ranks[build_idx], visitors["copies"].to_numpy()[probe_idx]
    )
    roots = _find_component_roots(
        len(shingle_sets), probe_ranks[probe_idx], build_ranks[build_idx]
    )
    linked = np.flatnonzero(link_counts)
    return (
        rows.take(first_idx[linked]),
        rows.take(first_idx[roots[linked]]),
        link_counts[linked],
    )


def _intersection_sizes(
    residents: list[np.ndarray], visitors: list[np.ndarray], candidates: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each candidate pair using bitsets. Other pairs get zero."""
    overlaps = np.zeros(candidates.shape, np.int64)
    probe_idx = np.flatnonzero(candidates.any(axis=1))
    build_idx = np.flatnonzero(candidates.any(axis=0))
    if not len(probe_idx):
        return overlaps
    vocab = np.sort(np.concatenate([residents[i] for i in build_idx]))
    vocab = vocab[np.append(True, vocab[1:] != vocab[:-1])]
    bitset_words = -(-len(vocab) // 64)

    def to_bitset(shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(vocab, shingles)
        bits = np.zeros(64 * bitset_words, bool)
        bits[positions[vocab.take(positions, mode="clip") == shingles]] = True
        return np.packbits(bits).view(np.uint64)

    build_bitsets = np.array([to_bitset(residents[i]) for i in build_idx])
    for i in probe_idx:
        candidate_idx = np.flatnonzero(candidates[i, build_idx])
        intersections = build_bitsets[candidate_idx]
        intersections &= to_bitset(visitors[i])
        overlaps[i, build_idx[candidate_idx]] = np.bitwise_count(intersections).sum(
            axis=1
        )
    return overlaps


def _find_component_roots(
    nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots

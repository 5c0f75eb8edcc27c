"""Random forests of fully grown trees.

Each tree has about as many nodes as there are rows, so the forest is stored as a table of compressed top trees
(the upper levels) and subtrees. A forest within the broadcast limit is broadcast, which avoids a shuffle. Otherwise
the binned rows are shuffled to tasks that each hold a batch of trees. If a single tree exceeds the limit, rows are
routed through its top tree to its subtrees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.numbers import constant_array
from lotwise.models.base import Learner, Model
from lotwise.models.growth import (
    MAX_SUBTREE_ROWS,
    grow_branches,
    grow_top_trees,
    rows_by_leaf,
)
from lotwise.models.packing import pack_nodes, unpack_nodes, unpacked_size
from lotwise.models.training_set import (
    Block,
    CheckpointedBlocks,
    Quantizer,
    TrainingSet,
    feature_matrix,
    hash_uniform,
)
from lotwise.models.trees import (
    HANDED_OFF,
    Rows,
    TreeSettings,
    attach_subtree,
    tree_values,
)
from lotwise.operators.joins import get_broadcast_limit
from lotwise.operators.splits import SEED, TrainingSubset
from lotwise.session import ship_package
from lotwise.storage import TempCheckpoints, checkpoint, settle, write_table

# A top tree is stored under node 0, and each subtree under the index of the top tree node it replaces.
_SUBTREE_SCHEMA = "tree int, node int, nodes binary"
_TOP_TREE_NODE = 0

# A routed batch holds the serialized ids and bins of rows routed to the same subtree.
_ROUTED_BATCH_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        **dict.fromkeys(("nodes", "ids", "bins"), pa.binary()),
    }
)

# Top trees have a few nodes per subtree. Trees are processed in batches of about this many subtrees in total.
_SUBTREES_PER_BATCH = 250_000
# Each tree shuffles its sample. This caps rows times trees per batch; shuffle data is released between batches.
_ROWS_PER_BATCH = 1 << 25

# A subtree or tree batch that scores more rows than this is replicated across tasks, salted by the "lane" column.
_ROWS_PER_LANE = 1_000_000
_ROWS_PER_BATCH_LANE = 2_000_000

# The number of times a row appears in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass(frozen=True)
class Forest(Model):
    """A fitted random forest. After training, ``scratch`` holds one checkpoint of its subtrees per batch."""

    grid: Quantizer
    trees: int
    pieces: DataFrame
    scratch: TempCheckpoints | None = None

    @property
    def features(self) -> Sequence[str]:
        return self.grid.features

    def predict(
        self, rows: DataFrame, output_column: str, id_column: str = "listing_id"
    ) -> DataFrame:
        ship_package(rows.sparkSession)
        packed_size = F.length("nodes")
        limit = get_broadcast_limit(rows.sparkSession)
        size_aggs = (
            F.sum(packed_size),
            F.sum(F.when(_is_top_tree(), unpacked_size())),
            F.sum(unpacked_size()),
        )
        sizes = sorted(self.pieces.groupBy("tree").agg(*size_aggs).collect())
        if sum(unpacked for *_, unpacked in sizes) <= limit:
            scored_df = rows.withColumn(output_column, self._broadcast_votes())
        else:
            keyed_df = settle(rows.withColumn("_row", F.monotonically_increasing_id()))
            top_batches = _packed(
                {
                    tree: top_size
                    for tree, packed, top_size, _ in sizes
                    if packed > limit
                },
                limit,
            )
            batches = _packed(
                {tree: packed for tree, packed, *_ in sizes if packed <= limit}, limit
            )
            totals_df = _sum_votes_by_id(
                self._votes_in_turns(
                    keyed_df.select("_row", *self.features), top_batches, batches
                )
            )
            scored_df = keyed_df.join(totals_df.toDF("_row", output_column), "_row")
        return scored_df.select(
            *rows.columns,
            self.grid.from_steps(F.col(output_column) / self.trees).alias(
                output_column
            ),
        )

    def describe(self) -> dict:
        return {"kind": "forest", "grid": asdict(self.grid), "trees": self.trees}

    def save(self, spark: SparkSession, location: str) -> None:
        write_table(self.pieces, f"{location}/pieces")
        super().save(spark, location)

    def move_to(self, spark: SparkSession, location: str) -> Forest:
        if not self.scratch:
            return super().move_to(spark, location)
        for i, batch_df in enumerate(self.scratch.kept):
            batch_df.write.mode("append" if i else "overwrite").parquet(
                f"{location}/pieces"
            )
            self.scratch.drop(batch_df)
        super().save(spark, location)
        return Forest(
            self.grid,
            self.trees,
            spark.read.schema(_SUBTREE_SCHEMA).parquet(f"{location}/pieces"),
        )

    def discard(self) -> None:
        if self.scratch:
            self.scratch.drop(*self.scratch.kept)

    def _broadcast_votes(self) -> Column:
        """Broadcast the forest and return a column that sums the predictions of all trees."""
        quantizer, full_trees = self.grid, {}
        for tree, node, nodes in sorted(self.pieces.collect()):
            subtree = unpack_nodes(nodes)
            full_trees[tree] = (
                subtree
                if node == _TOP_TREE_NODE
                else attach_subtree(full_trees[tree], node, subtree)
            )
        broadcast_trees = self.pieces.sparkSession.sparkContext.broadcast(
            list(full_trees.values())
        )

        @F.arrow_udf("double")
        def sum_votes_udf(*columns: pa.Array) -> pa.Array:
            bins = quantizer.to_bins(feature_matrix(*columns))
            return pa.array(
                sum(np.rint(tree_values(tree, bins)) for tree in broadcast_trees.value)
            )

        return sum_votes_udf(*self.features)

    def _votes_in_turns(
        self, df: DataFrame, top_batches: list[list[int]], batches: list[list[int]]
    ) -> Iterator[DataFrame]:
        """Yield votes for one part of the forest at a time to limit how much data is shuffled at once."""
        for batch in top_batches:
            yield self._routed_votes(df, batch)
        num_salts = max(1, math.ceil(df.count() / _ROWS_PER_BATCH_LANE))
        concurrency = max(
            1, df.sparkSession.sparkContext.defaultParallelism // num_salts
        )
        for start in range(0, len(batches), concurrency):
            yield self._batch_votes(df, batches[start : start + concurrency], num_salts)

    def _batch_votes(
        self, df: DataFrame, batches: list[list[int]], min_salts: int
    ) -> DataFrame:
        """Return each row's ``id`` and summed ``vote`` for each batch of complete trees."""
        quantizer = self.grid
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_salts = max(min_salts, parallelism // len(batches))
        batch_by_tree = {tree: i for i, batch in enumerate(batches) for tree in batch}

        def bin_and_salt(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in filter(len, record_batches):
                ids, bins = rows[0].to_numpy(), quantizer.to_bins(
                    feature_matrix(*rows.columns[1:])
                )
                shards = (
                    [array[salt::num_salts].tobytes() for salt in range(num_salts)]
                    for array in (ids, bins)
                )
                yield pa.record_batch(
                    [np.arange(num_salts, dtype=np.int32), *shards],
                    names=["lane", "ids", "bins"],
                )

        def predict_group(pieces: pa.Table, shards: pa.Table) -> pa.Table:
            ids = np.frombuffer(b"".join(shards["ids"].to_pylist()), np.int64)
            bins = np.frombuffer(
                b"".join(shards["bins"].to_pylist()), quantizer.bin_type
            ).reshape(-1, len(quantizer.features))
            return pa.table({"id": ids, "vote": _sum_tree_votes(pieces, bins)})

        def explode_range(count: int) -> Column:
            return F.explode(constant_array(range(count), "int"))

        batch_col = constant_array(
            [batch_by_tree.get(tree) for tree in range(self.trees)], "int"
        )[F.col("tree")]
        subtrees_df = self.pieces.filter(F.col("tree").isin(list(batch_by_tree)))
        replicated_df = subtrees_df.withColumn("batch", batch_col).withColumn(
            "lane", explode_range(num_salts)
        )
        shards_df = df.mapInArrow(
            bin_and_salt, "lane int, ids binary, bins binary"
        ).withColumn("batch", explode_range(len(batches)))
        cogrouped = replicated_df.groupBy("batch", "lane").cogroup(
            shards_df.groupBy("batch", "lane")
        )
        return cogrouped.applyInArrow(predict_group, "id bigint, vote double")

    def _routed_votes(self, df: DataFrame, batch: list[int]) -> DataFrame:
        """Return each row's ``id`` and ``vote`` for each tree in a batch whose top trees fit the broadcast limit."""
        quantizer = self.grid
        subtrees_df = self.pieces.filter(F.col("tree").isin(batch))
        top_trees = {
            row.tree: unpack_nodes(row.nodes)
            for row in subtrees_df.filter(_is_top_tree()).collect()
        }

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in filter(len, batches):
                ids = rows[0].to_numpy()
                bins = quantizer.to_bins(feature_matrix(*rows.columns[1:]))
                for tree, top_tree in top_trees.items():
                    yield pa.RecordBatch.from_pylist(
                        list(_parcels(tree, top_tree, ids, bins)), _ROUTED_BATCH_SCHEMA
                    )

        routed_df = df.mapInArrow(
            route_rows, f"{_SUBTREE_SCHEMA}, ids binary, bins binary"
        )
        by_subtree = routed_df.filter("nodes IS NULL").groupBy("tree", "node")
        num_salts = F.ceil(F.sum(F.length("ids") / 8) / _ROWS_PER_LANE).alias("lanes")
        # Small enough to broadcast: at most one row per top tree node.
        salt_counts_df = F.broadcast(checkpoint(by_subtree.agg(num_salts)))
        salt = F.pmod(F.xxhash64("ids"), F.coalesce("lanes", F.lit(1)))
        replicated_df = subtrees_df.join(salt_counts_df, ["tree", "node"]).withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        )
        salted_df = routed_df.join(salt_counts_df, ["tree", "node"], "left").withColumn(
            "lane", salt
        )
        salted_df = salted_df.unionByName(replicated_df, allowMissingColumns=True)
        keys = ("tree", "node", "lane")
        sorted_df = salted_df.repartition(*keys).sortWithinPartitions(
            *keys, F.col("nodes").isNull()
        )
        return sorted_df.mapInArrow(
            partial(_predict_subtrees, quantizer.bin_type), "id bigint, vote double"
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest learner. With one tree and ``bootstrap`` disabled, it fits a plain regression tree.

    Subtrees are grown in one long stage that would block the short passes of other learners.
    Setting ``core_share`` below one leaves cores free for them without affecting the fitted trees.
    """

    trees: int = 100
    bootstrap: bool = True
    tree: TreeSettings = TreeSettings()
    branch_rows: int = MAX_SUBTREE_ROWS
    core_share: float = 1.0

    def fit_each(
        self, data: TrainingSet, subsets: Sequence[TrainingSubset]
    ) -> list[Forest]:
        spark = data.rows.sparkSession
        quantizer = data.grid(self.tree.bins)
        # For very large tables, enlarge the subtrees rather than the top tree so that one tree always fits in a batch.
        learner = replace(
            self,
            branch_rows=max(self.branch_rows, data.count // _SUBTREES_PER_BATCH + 1),
        )
        batch_size = _SUBTREES_PER_BATCH // (data.count // learner.branch_rows + 1)
        batch_size = max(1, min(batch_size, _ROWS_PER_BATCH // max(data.count, 1)))
        batches = [
            range(self.trees)[start : start + batch_size]
            for start in range(0, self.trees, batch_size)
        ]
        forests = []
        with CheckpointedBlocks(data.blocks().map(quantizer.snap)) as cached:
            for subset in subsets:
                checkpoints = TempCheckpoints()
                for batch in batches:
                    checkpoints.keep(
                        spark.createDataFrame(
                            learner._grow(cached.blocks, subset, batch), _SUBTREE_SCHEMA
                        )
                    )
                forests.append(
                    Forest(
                        quantizer,
                        self.trees,
                        reduce(DataFrame.union, checkpoints.kept),
                        checkpoints,
                    )
                )
        return forests

    def _grow(
        self, blocks: RDD[Block], subset: TrainingSubset, batch: range
    ) -> RDD[tuple[int, int, bytes]]:
        def sample_rows(block: Block, tree: int) -> Rows:
            counts = (
                _POISSON_CDF.searchsorted(hash_uniform(block.ids, SEED + tree))
                if self.bootstrap
                else 1
            )
            weight = (subset.learns_from(block.ranks) * counts).astype(np.uint8)
            return Rows(block.features, block.target, weight).take(weight.nonzero()[0])

        def pack_subtree(
            keyed_subtree: tuple[tuple[int, int], np.ndarray],
        ) -> tuple[int, int, bytes]:
            return *keyed_subtree[0], pack_nodes(keyed_subtree[1])

        settings = {tree: replace(self.tree, seed=-tree) for tree in batch}
        top_trees = grow_top_trees(
            blocks, sample_rows, settings, self.branch_rows, singly=True
        )
        top_trees_rdd = blocks.context.parallelize(
            [((tree, _TOP_TREE_NODE), nodes) for tree, nodes in top_trees.items()], 1
        )
        subtrees_rdd = grow_branches(blocks, sample_rows, settings, top_trees).map(
            pack_subtree
        )
        if self.core_share < 1:
            subtrees_rdd = subtrees_rdd.coalesce(
                math.ceil(self.core_share * blocks.context.defaultParallelism)
            )
        return subtrees_rdd.union(top_trees_rdd.map(pack_subtree))


def _is_top_tree() -> Column:
    return F.col("node") == _TOP_TREE_NODE


def _packed(sizes: Mapping[int, int], limit: int) -> list[list[int]]:
    """Group trees into batches with a total size of at most ``limit``. An oversized tree gets its own batch."""
    batches, remaining = [], 0
    for tree, size in sizes.items():
        if size > remaining:
            batches.append([])
            remaining = limit
        batches[-1].append(tree)
        remaining -= size
    return batches


def _sum_votes_by_id(vote_dfs: Iterator[DataFrame]) -> DataFrame:
    """Sum ``vote`` by ``id``, releasing each DataFrame's shuffle data before processing the next."""
    checkpoints = TempCheckpoints()
    for votes_df in vote_dfs:
        prev_totals = checkpoints.kept
        checkpoints.keep(
            reduce(DataFrame.union, prev_totals, votes_df)
            .groupBy("id")
            .agg(F.sum("vote").alias("vote"))
        )
        checkpoints.drop(*prev_totals)
    return checkpoints.kept[0]


def _sum_tree_votes(pieces: pa.Table, bins: np.ndarray) -> np.ndarray:
    """Sum the predictions of a batch of complete trees, unpacking one subtree at a time."""
    trees = defaultdict(dict)
    votes = np.zeros(len(bins))
    for tree, node, nodes in zip(
        pieces["tree"].to_pylist(), pieces["node"].to_pylist(), pieces["nodes"]
    ):
        trees[tree][node] = nodes
    for packed in trees.values():
        top_tree = unpack_nodes(packed[_TOP_TREE_NODE].as_py())
        for node, indices in rows_by_leaf(top_tree, bins):
            subtree = (
                unpack_nodes(packed[node].as_py())
                if top_tree["state"][node] == HANDED_OFF
                else top_tree[[node]]
            )
            votes[indices] += np.rint(tree_values(subtree, bins.take(indices, axis=0)))
    return votes


def _parcels(
    tree: int, top_tree: np.ndarray, ids: np.ndarray, bins: np.ndarray
) -> Iterator[dict]:
    """Group rows by destination subtree and yield one serialized batch per group.

    A terminal leaf of the top tree may receive a large fraction of all rows. To avoid skew, its batches embed the
    leaf and are salted with negative node ids, which can't collide with any subtree's.
    """
    for node, indices in rows_by_leaf(top_tree, bins):
        routed_batch = {
            "tree": tree,
            "node": node,
            "ids": ids[indices].tobytes(),
            "bins": bins[indices].tobytes(),
        }
        if top_tree["state"][node] != HANDED_OFF:
            routed_batch |= {
                "node": -1 - int(ids[indices[0]]) % 2**30,
                "nodes": top_tree[[node]].tobytes(),
            }
        yield routed_batch


def _predict_subtrees(
    bin_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score routed rows with one subtree in memory at a time. Each subtree must precede its rows in the input."""
    for batch in batches:
        for nodes, ids, bins in zip(
            *(batch[name].to_pylist() for name in ("nodes", "ids", "bins"))
        ):
            if nodes:
                subtree = unpack_nodes(nodes)
            if ids:
                row_ids = np.frombuffer(ids, np.int64)
                votes = tree_values(
                    subtree, np.frombuffer(bins, bin_type).reshape(len(row_ids), -1)
                )
                yield pa.record_batch({"id": row_ids, "vote": np.rint(votes)})

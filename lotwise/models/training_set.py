"""Training rows stored as cached blocks of arrays.

Ensembles make hundreds of short passes over the same rows. Like Spark ML's own learners, they use a cached
RDD to avoid the cost of query planning, code generation and row conversion on every pass.
"""

from __future__ import annotations

import math
import pickle
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from statistics import median_low
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from lotwise.operators.quantiles import add_cumulative_counts, value_counts
from lotwise.operators.splits import Holdout, TrainingSubset
from lotwise.session import ship_package
from lotwise.storage import RollingCheckpoints, get_checkpoint_dir

# A block holds up to 1M rows and 16M residuals (one per row per model trained on it). A pass over fewer than
# 128K residuals takes less time than launching its task.
_MAX_BLOCK_ROWS = 1 << 20
_MIN_BLOCK_RESIDUALS = 1 << 17
_MAX_BLOCK_RESIDUALS = 1 << 24
# Maximum number of tiles a task processes sequentially once all cores are in use.
_TILES_PER_TASK = 4

# The bulk of the targets spans 2^20 quantization steps. The full range spans at most 2^80, beyond double precision.
_BULK_BITS, _RANGE_BITS = 20, 80
_STEPS_PER_CHECKPOINT = 10
# Residuals compress poorly, and decompressing them on every pass takes about as long as building the histograms.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER


class Block(NamedTuple):
    ids: np.ndarray
    ranks: np.ndarray
    features: np.ndarray
    target: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """Bins features for tree learners and quantizes the target in steps of about a millionth of its spread.

    Integer sums are exact, so trees don't depend on partitioning or on the order in which tasks finish.
    The spread ignores outliers, so they don't reduce the precision of the other targets.
    """

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    origin: float
    step: float

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], target: str, bins: int
    ) -> Quantizer:
        """Use one bin per distinct value if there are at most ``bins``; otherwise centre bins on exact quantiles."""
        columns = [*features, target]
        numeric_df = rows.selectExpr(*(f"double({name}) AS {name}" for name in columns))
        counts_df = value_counts(
            numeric_df.unpivot([], None, "feature", "cell"), "cell", ["feature"]
        )
        is_quantile_boundary = (
            f"div(up_to * {bins}, all_rows) > div((up_to - rows) * {bins}, all_rows)"
        )
        is_min_target = f"feature = '{target}' AND up_to = rows"
        cumulative_df = add_cumulative_counts(counts_df, ["feature"])
        centres_df = cumulative_df.filter(
            f"all_values <= {bins} OR {is_quantile_boundary} OR {is_min_target}"
        )
        centre_rows = centres_df.select("feature", "value").collect()
        *centres, targets = (
            np.sort([value for feature, value in centre_rows if feature == name])
            for name in columns
        )
        edges = [(values[:-1] / 2 + values[1:] / 2).tolist() for values in centres]
        if len(targets) < 2:
            return cls(list(features), edges, float(targets.sum()), 1.0)
        gaps = np.diff(targets).tolist()
        step = max(
            median_low(gaps) * len(gaps) / 2**_BULK_BITS, sum(gaps) / 2**_RANGE_BITS
        )
        return cls(list(features), edges, median_low(targets.tolist()), step)

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.edges)))

    def to_bins(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, matrix.T)]
        ).astype(self.bin_type)

    def to_steps(self, target: np.ndarray) -> np.ndarray:
        return np.rint((target - self.origin) / self.step)

    def from_steps(self, steps):
        return self.origin + steps * self.step

    def snap(self, block: Block) -> Block:
        """Quantize a block's features and target. Bins are column-major to match how histograms read them."""
        bins = np.asfortranarray(self.to_bins(block.features))
        return block._replace(features=bins, target=self.to_steps(block.target))


class TrainingSet:
    """The training rows of a holdout split, with the feature and target column names."""

    def __init__(self, holdout: Holdout, features: Sequence[str], target: str):
        self.rows = holdout.train
        self.count = holdout.train_count
        self.everything = TrainingSubset(holdout.train_count)
        self.features = list(features)
        self.target = target
        self._grids: dict[int, Quantizer] = {}
        self._fitting = threading.Lock()

    def grid(self, bins: int) -> Quantizer:
        with self._fitting:
            if bins not in self._grids:
                self._grids[bins] = Quantizer.fit(
                    self.rows, self.features, self.target, bins
                )
        return self._grids[bins]

    def blocks(self, num_partitions: int | None = None) -> RDD[Block]:
        """Hash-partition the rows by listing ID and build one block per partition."""
        spark = self.rows.sparkSession
        features = self.features
        target = self.target

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list).sort_by("listing_id")
                ids, ranks, targets = (
                    table[name].to_numpy()
                    for name in ("listing_id", "train_rank", target)
                )
                block = Block(
                    ids,
                    ranks,
                    feature_matrix(*(table[name] for name in features)),
                    targets,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        train_df = self.rows.select("listing_id", "train_rank", target, *features)
        ship_package(spark)
        get_checkpoint_dir(spark)
        serialized_df = train_df.repartition(
            num_partitions or self._tasks(1), "listing_id"
        ).mapInArrow(serialize_partition, "block binary")
        return serialized_df.rdd.map(lambda row: pickle.loads(row.block))

    def tiles(
        self, grid: Quantizer, sample_by_family: Mapping[int, int], num_models: int
    ) -> RDD[tuple[Sequence[int], Block]]:
        """Return (model families, quantized block) tiles that cover each family and row combination exactly once.

        A histogram is as large for a small block as for a large one, so work is partitioned by model first, and
        by row only as far as the block size limit requires. ``sample_by_family`` maps each model family to the ID
        of its row sample. Families that share a sample are colocated where possible.
        """
        num_tiles = self._tasks(num_models)
        min_blocks = max(2, math.ceil(self.count / _MAX_BLOCK_ROWS))
        num_groups = min(len(sample_by_family), num_tiles // min_blocks)
        sorted_families = sorted(
            sample_by_family,
            key=lambda family: (
                sample_by_family[family] % num_groups,
                sample_by_family[family],
            ),
        )
        blocks = self.blocks(num_tiles // num_groups).map(grid.snap)
        if num_groups == 1:
            return blocks.map(lambda block: (sorted_families, block))
        blocks.checkpoint()
        blocks.count()
        cores_per_block = math.ceil(
            blocks.context.defaultParallelism / blocks.getNumPartitions()
        )
        tasks_per_block = min(
            num_groups, max(cores_per_block, math.ceil(num_groups / _TILES_PER_TASK))
        )
        family_groups = [
            group.tolist() for group in np.array_split(sorted_families, num_groups)
        ]
        return blocks.context.parallelize(family_groups, tasks_per_block).cartesian(
            blocks
        )

    def _tasks(self, num_models: int) -> int:
        max_useful_tasks = self.count * num_models // _MIN_BLOCK_RESIDUALS
        parallelism = min(
            max_useful_tasks, self.rows.sparkSession.sparkContext.defaultParallelism
        )
        return max(
            2,
            parallelism,
            math.ceil(
                self.count / min(_MAX_BLOCK_ROWS, _MAX_BLOCK_RESIDUALS / num_models)
            ),
        )


class CheckpointedBlocks:
    """Cached blocks that are updated iteratively and checkpointed periodically.

    The state is checkpointed to the shared directory at an interval of ``every`` steps, so losing an executor means
    recomputing at most that many steps for its blocks. Exiting the context releases the cache and the checkpoints.
    The initial repartition's shuffle files are cleaned up as soon as a checkpoint replaces them.
    """

    def __init__(self, blocks: RDD, every: int = _STEPS_PER_CHECKPOINT):
        self._dealt = blocks
        self._checkpoints = RollingCheckpoints()
        self._states = [self._checkpoints.add(blocks).persist(_UNCOMPRESSED)]
        self._steps, self._every = 0, every

    def __enter__(self) -> CheckpointedBlocks:
        return self

    def __exit__(self, *_) -> None:
        for state in self._states:
            state.unpersist()
        self._free_dealt_rows()
        self._checkpoints.drop_all()

    @property
    def blocks(self) -> RDD:
        return self._states[-1]

    def advance(self, transform: Callable) -> None:
        """Lazily apply ``transform`` to every block; it runs as part of the next pass."""
        self.drop_earlier()
        self._steps += 1
        updated_blocks = self.blocks.map(transform)
        if self._steps % self._every == 0:
            updated_blocks = self._checkpoints.add(updated_blocks)
        self._states.append(updated_blocks.persist(_UNCOMPRESSED))

    def drop_earlier(self) -> None:
        """Release upstream caches, shuffle files and checkpoints. Call once the latest blocks are materialized."""
        while len(self._states) > 1:
            self._states.pop(0).unpersist()
        self._free_dealt_rows()
        self._checkpoints.drop_superseded()

    def _free_dealt_rows(self) -> None:
        if not self._steps:
            self._dealt.cleanShuffleDependencies()


def reduce_blocks(summaries: RDD, combine: Callable):
    """Tree-reduce the per-block summaries, with enough levels to limit the fan-in to about 100."""
    return summaries.treeReduce(
        combine, depth=max(1, math.ceil(math.log(summaries.getNumPartitions(), 100)))
    )


def feature_matrix(*columns: pa.Array) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float)


def hash_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1) using SplitMix64. Results are deterministic across task retries."""
    hashes = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return (hashes >> 11) * 2.0**-53

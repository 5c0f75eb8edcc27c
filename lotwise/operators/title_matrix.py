"""Title vectors as a sparse matrix partitioned into row blocks, for iterative matrix multiplication.

As in Spark ML's ALS, the blocks are not reshuffled. Term-keyed tables are never joined to individual entries:
each block receives one row per distinct term and aggregates its results locally before they are shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import limit_arrow_batch_size, ship_package
from lotwise.storage import TempCheckpoints, get_checkpoint_dir

# Products are summed in fixed point (multiples of 2^-40), which is exact: identical titles get bit-identical results.
_FIXED_POINT_SCALE = float(1 << 40)

_ENTRIES_PER_BLOCK = 1 << 20
_TITLES_PER_CHUNK = 1 << 12
# Small enough for a chunk's products to fit in the CPU cache.
_ENTRIES_PER_CHUNK = 1 << 9


class TitleBlock(NamedTuple):
    """A sparse block of title vectors. ``lengths`` counts entries per title; ``columns`` index the distinct terms."""

    ids: pa.Array
    terms: pa.Array
    lengths: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def slices(self) -> Iterator[TitleBlock]:
        offsets = np.append(0, self.lengths.cumsum())
        for start in range(0, len(self.ids), _TITLES_PER_CHUNK):
            indices = np.arange(start, min(start + _TITLES_PER_CHUNK, len(self.ids)))
            entries = slice(offsets[start], offsets[start + len(indices)])
            yield TitleBlock(
                self.ids.take(indices),
                self.terms,
                self.lengths[indices],
                self.columns[entries],
                self.weights[entries],
            )

    def owners(self) -> np.ndarray:
        """Return the row (title) index of each entry."""
        return np.arange(len(self.ids)).repeat(self.lengths)

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the title vectors by ``directions``, a matrix with one row per term."""

        def compute_products(entries: np.ndarray) -> np.ndarray:
            rows = directions.take(self.columns[entries], axis=0)
            rows *= (self.weights[entries] * _FIXED_POINT_SCALE)[..., None]
            return np.rint(rows, out=rows)

        sums = _segment_sums(self.lengths, compute_products, directions.shape[1])
        return np.divide(sums, _FIXED_POINT_SCALE, out=sums)

    def back_project(self, points: np.ndarray) -> np.ndarray:
        """Return, for each term, the weighted sum of the ``points`` of the titles that contain it."""
        order = self.columns.argsort(kind="stable")
        row_indices = self.owners()[order]
        weights = self.weights[order]

        def compute_products(entries: np.ndarray) -> np.ndarray:
            rows = points.take(row_indices[entries], axis=0)
            return np.multiply(rows, weights[entries][..., None], out=rows)

        return _segment_sums(
            np.bincount(self.columns, minlength=len(self.terms)),
            compute_products,
            points.shape[1],
        )


@dataclass(frozen=True)
class TitleMatrix:
    """Title vectors stored as ``blocks`` keyed by block ID, each with a bounded number of entries.

    The blocks are checkpointed by ``scratch`` and remain valid until it releases them.
    """

    spark: SparkSession
    id_field: str
    blocks: RDD[tuple[int, TitleBlock]]
    scratch: TempCheckpoints

    @classmethod
    def of(cls, vectors: DataFrame | TitleMatrix) -> TitleMatrix:
        if isinstance(vectors, TitleMatrix):
            return vectors
        entries = F.expr(
            "sort_array(collect_list(struct(term, weight)) FILTER (WHERE term IS NOT NULL)) AS entries"
        )
        return cls._packed(
            vectors.groupBy("id").agg(entries), _build_weighted_block, TempCheckpoints()
        )

    @classmethod
    def of_words(
        cls, titles: DataFrame, factors: DataFrame, scratch: TempCheckpoints
    ) -> TitleMatrix:
        """Build L2-normalised vectors from (unique ID, word array) rows, counting terms within each block.

        Each count is scaled by its term's value in ``factors``. Terms missing from ``factors`` are dropped.
        """
        with TempCheckpoints() as count_checkpoints:
            counts = cls._packed(
                titles.toDF("id", "entries"), _build_term_count_block, count_checkpoints
            )
            term_factors = factors.toDF("term", "factor").select(
                "term", F.array("factor")
            )
            stored = scratch.keep(counts.numbered_beside((term_factors, 1)))
        return replace(
            counts,
            blocks=stored.mapValues(lambda pair: _to_unit_vectors(*pair)),
            scratch=scratch,
        )

    @classmethod
    def _packed(
        cls,
        titles: DataFrame,
        to_block: Callable[..., TitleBlock],
        scratch: TempCheckpoints,
    ) -> TitleMatrix:
        ship_package(spark := titles.sparkSession)
        get_checkpoint_dir(spark)
        limit_arrow_batch_size(spark)
        packed = (
            titles.sortWithinPartitions("id")
            .mapInArrow(partial(_pack_blocks, to_block), "block binary")
            .rdd
        )
        num_partitions = max(packed.getNumPartitions(), 1)
        blocks = packed.mapPartitionsWithIndex(
            lambda index, rows: (
                (index + i * num_partitions, pickle.loads(row.block))
                for i, row in enumerate(rows)
            )
        ).partitionBy(num_partitions)
        return cls(
            spark, f"id {dict(titles.dtypes)['id']}", scratch.keep(blocks), scratch
        )

    def worded(self) -> TitleMatrix:
        """Filter out titles with no terms."""

        def drop_empty_titles(block: TitleBlock) -> TitleBlock:
            return block._replace(
                ids=block.ids.filter(block.lengths > 0),
                lengths=block.lengths[block.lengths > 0],
            )

        return replace(self, blocks=self.blocks.mapValues(drop_empty_titles))

    def beside(self, *tables: tuple[DataFrame, int]) -> RDD[tuple]:
        """Join the blocks to each ``(table, width)`` pair, returning ``(block, *matrices)`` tuples.

        Each table has a join key (``term`` or ``id``) and a numeric array column. Its matrix has one row per
        term or title in the block, zero-filled for keys missing from the table.
        """
        return self.numbered_beside(*tables).values()

    def numbered_beside(
        self, *tables: tuple[DataFrame, int], notes: RDD | None = None
    ) -> RDD[tuple[int, tuple]]:
        """Return the ``beside`` tuples keyed by block ID, appending each block's value from ``notes`` if given.

        If ``notes`` is derived from an earlier result with ``mapValues``, it is co-partitioned and needs no shuffle.
        """
        specs = [(table.columns[0] == "term", width) for table, width in tables]

        def assemble_matrices(group: list[list]) -> tuple:
            (block,), *others = group
            bundles = others.pop() if specs else ()
            matrices = [
                np.zeros((len(block.terms if by_term else block.ids), width))
                for by_term, width in specs
            ]
            for table_index, bundle in bundles:
                positions, rows = pickle.loads(bundle)
                matrices[table_index][positions] = rows
            return block, *matrices, *(value for (value,) in others)

        num_partitions = self.blocks.getNumPartitions()
        others = [] if notes is None else [notes]
        if tables:
            tagged = (
                self._parcels(table).withColumn("table", F.lit(i))
                for i, (table, _) in enumerate(tables)
            )
            bundles = reduce(DataFrame.union, tagged).rdd.map(
                lambda row: (row.block, (row.table, row.parcel))
            )
            others.append(bundles.partitionBy(num_partitions))
        if not others:
            return self.blocks.mapValues(lambda block: (block,))
        return _cogroup([self.blocks, *others], num_partitions).mapValues(
            assemble_matrices
        )

    def rows(
        self, blocks: RDD[tuple], func: Callable[..., Iterable[dict]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each tuple in ``blocks`` and combine the column batches it yields into a DataFrame."""

        def deserialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch["batch"]
            )

        pickled = blocks.flatMap(
            lambda args: (
                (pickle.dumps(pa.record_batch(columns)),) for columns in func(*args)
            )
        )
        return self.spark.createDataFrame(pickled, "batch binary").mapInArrow(
            deserialise, schema
        )

    def title_rows(
        self, blocks: RDD[tuple], func: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block slice and the block's term matrices, returning one row per ``id``."""

        def map_slices(block: TitleBlock, *matrices: np.ndarray) -> Iterator[dict]:
            return (
                {"id": chunk.ids, **func(chunk, *matrices)} for chunk in block.slices()
            )

        return self.rows(blocks, map_slices, f"{self.id_field}, {schema}")

    def entries(self, labels: DataFrame | None = None) -> DataFrame:
        """Return each entry's ``term`` and ``weight``, plus its title's integer ``label`` if given per ``id``."""

        def explode_entries(
            block: TitleBlock, *label_matrices: np.ndarray
        ) -> Iterator[dict]:
            columns = {"weight": block.weights}
            if label_matrices:
                columns["label"] = (
                    label_matrices[0].astype(np.int32).repeat(block.lengths)
                )
            for start in range(0, len(block.columns), step := 8 * _TITLES_PER_CHUNK):
                terms = block.terms.take(block.columns[start : start + step])
                yield {
                    "term": terms,
                    **{
                        name: values[start : start + step]
                        for name, values in columns.items()
                    },
                }

        if labels is None:
            return self.rows(
                self.beside(), explode_entries, "term string, weight double"
            )
        blocks = self.beside((labels.select("id", F.array("label")), 1))
        return self.rows(
            blocks, explode_entries, "term string, weight double, label int"
        )

    @cached_property
    def _term_places(self) -> DataFrame:
        return self.scratch.keep(self._places("terms", "term string"))

    def _places(self, key_attr: str, field: str) -> DataFrame:
        def locate(block_id: int, block: TitleBlock) -> Iterator[dict]:
            positions = np.arange(len(keys := getattr(block, key_attr)), dtype=np.int32)
            yield {
                field.split()[0]: keys,
                "block": np.full_like(positions, block_id),
                "position": positions,
            }

        return self.rows(self.blocks, locate, f"{field}, block int, position int").toDF(
            "wanted", "block", "position"
        )

    def _parcels(self, table: DataFrame) -> DataFrame:
        routing_table = (
            self._term_places
            if table.columns[0] == "term"
            else self._places("ids", self.id_field)
        )
        joined = routing_table.join(
            table.toDF("key", "numbers"), F.expr("wanted <=> key")
        )
        return joined.select("block", "position", "numbers").mapInArrow(
            _bundle_rows_by_block, "block int, parcel binary"
        )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _cogroup(rdds: list[RDD], num_partitions: int) -> RDD[tuple[int, list[list]]]:
    """Cogroup the RDDs by key. Unlike ``groupWith``, this preserves the inputs' partition count."""
    num_rdds = len(rdds)
    tagged = reduce(
        RDD.union,
        (rdd.mapValues(lambda value, i=i: (i, value)) for i, rdd in enumerate(rdds)),
    )
    groups = tagged.groupByKey(num_partitions)
    return groups.mapValues(
        lambda pairs: [
            [value for tag, value in pairs if tag == i] for i in range(num_rdds)
        ]
    )


def _build_weighted_block(ids: pa.Array, entries: pa.Array) -> TitleBlock:
    terms, weights = entries.flatten().flatten()
    encoded = terms.dictionary_encode()
    columns = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return TitleBlock(
        ids,
        encoded.dictionary,
        entries.value_lengths().to_numpy(),
        columns,
        weights.to_numpy(),
    )


def _build_term_count_block(ids: pa.Array, words: pa.Array) -> TitleBlock:
    """Build a block whose weights are term counts. Each title's terms are sorted in code-point order."""
    terms = words.flatten().unique().sort()
    row_indices = np.arange(len(ids)).repeat(words.value_lengths().to_numpy())
    width = max(len(terms), 1)
    cells, counts = np.unique(
        row_indices * width + pc.index_in(words.flatten(), terms).to_numpy(),
        return_counts=True,
    )
    arrays = np.bincount(cells // width, minlength=len(ids)), cells % width, counts
    return TitleBlock(
        ids,
        terms,
        *(array.astype(np.min_scalar_type(array.max(initial=0))) for array in arrays),
    )


def _to_unit_vectors(counts: TitleBlock, factors: np.ndarray) -> TitleBlock:
    in_vocab = factors[:, 0] != 0
    entry_mask = in_vocab[counts.columns]
    rows = counts.owners()[entry_mask]
    columns = counts.columns[entry_mask]
    products = counts.weights[entry_mask] * factors[columns, 0]
    weights = products / np.sqrt(np.bincount(rows, products * products))[rows]
    lengths = np.bincount(rows, minlength=len(counts.ids))
    column_map = (in_vocab.cumsum() - 1).astype(columns.dtype)
    return TitleBlock(
        counts.ids, counts.terms.filter(in_vocab), lengths, column_map[columns], weights
    )


def _pack_blocks(
    to_block: Callable[..., TitleBlock], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialise_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = to_block(
            *(
                column.combine_chunks()
                for column in pa.Table.from_batches(buffer).columns
            )
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += len(batch) + len(batch["entries"].flatten())
        if size >= _ENTRIES_PER_BLOCK:
            yield serialise_block(buffer)
            buffer, size = [], 0
    if buffer:
        yield serialise_block(buffer)


def _bundle_rows_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise each batch's rows into one bundle per destination block."""
    for batch in filter(len, batches):
        blocks, positions = batch["block"].to_numpy(), batch["position"].to_numpy()
        values, order = batch["numbers"].flatten().to_numpy().reshape(
            len(batch), -1
        ), blocks.argsort(kind="stable")
        unique_blocks, starts = np.unique(blocks[order], return_index=True)
        bundles = [
            pickle.dumps((positions[rows], values[rows]))
            for rows in np.split(order, starts[1:])
        ]
        yield pa.record_batch({"block": unique_blocks, "parcel": bundles})


def _segment_sums(
    lengths: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray], width: int
) -> np.ndarray:
    """Sum contiguous row segments, computing the rows in chunks. Segments of equal length are batched together."""
    sums = np.zeros((len(lengths), width))
    starts = lengths.cumsum() - lengths
    order = lengths.argsort(kind="stable")
    unique_lengths, group_starts = np.unique(lengths[order], return_index=True)
    for length, segments in zip(
        unique_lengths.tolist(), np.split(order, group_starts[1:])
    ):
        for chunk_start in range(0, length, _ENTRIES_PER_CHUNK):
            offsets = np.arange(
                chunk_start, min(chunk_start + _ENTRIES_PER_CHUNK, length)
            )
            for batch_start in range(
                0, len(segments), batch_size := _ENTRIES_PER_CHUNK // len(offsets)
            ):
                batch = segments[batch_start : batch_start + batch_size]
                sums[batch] += get_rows(offsets[:, None] + starts[batch]).sum(axis=0)
    return sums

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwise.frames import from_records
from lotwise.operators.encoding import OrdinalEncoder
from lotwise.operators.joins import anti_join_stored, fits_broadcast, lookup_join
from lotwise.operators.ranking import add_row_numbers
from lotwise.operators.splits import Holdout, TrainingSubset, split_holdout


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, as_on_a_cluster, configure, how
):
    configure("spark.sql.shuffle.partitions", 16)
    join_key = F.when(F.col("id") < 8000, 7).when(F.col("id") >= 16_000, F.col("id"))
    skewed_df = spark.range(24_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 24_000 / 8
    )


def test_broadcast_depends_on_measured_bytes(spark, configure):
    configure("spark.lotwise.broadcastBytes", 10_000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) AS text"))
    assert not fits_broadcast(
        spark.range(10).selectExpr("array_repeat(1D, 200) AS numbers")
    )


@pytest.mark.parametrize("limit", [0, 10_000])
def test_anti_join_excludes_stored_keys(spark, configure, limit):
    configure("spark.lotwise.broadcastBytes", limit)
    assert sorted(
        anti_join_stored(spark.range(3, 8), spark.range(6), ["id"]).collect()
    ) == [(6,), (7,)]


def test_rows_are_numbered_in_order_across_partitions(spark, as_on_a_cluster):
    numbered_df, count = add_row_numbers(
        spark.range(1000).repartition(5), "number", [F.desc("id")], start=10
    )
    assert count == 1000 and numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {i: 1009 - i for i in range(1000)}


@pytest.mark.parametrize(("rows", "tested"), [(1000, 200), (11, 3), (1, 1), (0, 0)])
def test_holdout_split_sizes_are_exact(spark, rows, tested):
    holdout = split_holdout(spark.range(rows).toDF("listing_id"))
    assert (holdout.test.count(), holdout.train.count(), holdout.train_count) == (
        tested,
        rows - tested,
        rows - tested,
    )


def test_remainder_rows_are_assigned_to_first_folds():
    assert [len(fold.held_out) for fold in Holdout(None, 7).folds(5)] == [2, 2, 1, 1, 1]
    assert [len(fold.held_out) for fold in Holdout(None, 2).folds(3)] == [1, 1, 0]


@pytest.mark.parametrize("rows", range(1, 8))
def test_training_subset_first_skips_held_out_fold(rows):
    ranks = np.arange(1, 11)
    subset = TrainingSubset(10, range(4, 7)).first(rows)
    assert list(ranks[subset.learns_from(ranks)]) == [1, 2, 3, 7, 8, 9, 10][:rows]
    assert subset.size == rows


def test_strict_ordinal_encoder_rejects_unseen_values(spark):
    def make_labels_df(*values):
        return from_records(
            spark, [{"label": value} for value in values], {"label": "string"}
        )

    encoder = OrdinalEncoder.fit(make_labels_df("b", "a", "b"), ["label"])
    assert sorted(
        encoder.transform(make_labels_df("b", "c", None), ["label"]).collect()
    ) == [(-1,), (-1,), (1,)]
    with pytest.raises(PySparkException, match="no code for label c"):
        encoder.transform(make_labels_df("a", "c"), ["label"], strict=True).collect()

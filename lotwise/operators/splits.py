"""Deterministic, exact-size train/test splits and contiguous cross-validation folds."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.ranking import add_row_numbers

SEED = 42
TEST_FRACTION = Fraction(1, 5)


@dataclass(frozen=True)
class TrainingSubset:
    """The training rows used for one fit: ranks up to and including ``last``, excluding ``held_out``."""

    last: int
    held_out: range = range(0)

    @property
    def size(self) -> int:
        return self.last - len(
            range(self.held_out.start, min(self.held_out.stop, self.last + 1))
        )

    def holds_out(self, rank):
        """Return a mask of the held-out ranks. Like ``learns_from``, accepts a Column or an array."""
        return (rank >= self.held_out.start) & (rank < self.held_out.stop)

    def learns_from(self, rank):
        return (rank <= self.last) & ~self.holds_out(rank)

    def first(self, num_rows: int) -> TrainingSubset:
        """Return this subset limited to its first ``num_rows`` rows."""
        return TrainingSubset(
            (
                num_rows
                if num_rows < self.held_out.start
                else num_rows + len(self.held_out)
            ),
            self.held_out,
        )


@dataclass(frozen=True)
class Holdout:
    """A train/test split of listings, with ``shuffle_rank``, ``subset`` and, for training rows, ``train_rank``."""

    rows: DataFrame
    train_count: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("subset") == "test")

    def folds(self, num_folds: int) -> list[TrainingSubset]:
        """Return one training subset per fold, with that fold held out. Remainder rows go to the first folds."""
        fold_size, remainder = divmod(self.train_count, num_folds)
        starts = [
            1 + fold * fold_size + min(fold, remainder) for fold in range(num_folds + 1)
        ]
        return [
            TrainingSubset(self.train_count, range(start, stop))
            for start, stop in zip(starts, starts[1:])
        ]

    def fold_number(self, num_folds: int) -> Column:
        """Return the zero-based fold index for training rows, or null for test rows."""
        return sum(
            (F.col("train_rank") >= fold.held_out.stop).cast("int")
            for fold in self.folds(num_folds)
        )


def split_holdout(
    listings: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Holdout:
    """Order by a seeded hash of ``listing_id`` and hold out exactly the first ``test_fraction`` of rows, rounded up."""
    digest = F.unhex(
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("listing_id").cast("string")))
    )
    ranked, count = add_row_numbers(listings, "shuffle_rank", [digest, "listing_id"])
    test_count = math.ceil(count * test_fraction)
    is_train = F.col("shuffle_rank") > test_count
    split_columns = {
        "subset": F.when(is_train, "train").otherwise("test"),
        "train_rank": F.when(is_train, F.col("shuffle_rank") - test_count),
    }
    return Holdout(ranked.withColumns(split_columns), count - test_count)

"""Exact, deterministic stratified splitting and sampling."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from siftline.operators.ranking import with_global_row_number

CLASSES = (0, 1)
TRAIN, TEST = "train", "test"


def filter_labelled_rows(df: DataFrame, label_col: str) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(col(label_col).isin(*CLASSES))


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_share: float = 0.2,
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Assign each labelled row a train/test ``subset`` and each training row a ``fold``.

    The test set holds ``test_share`` of the rows, rounded up, and preserves class proportions to
    within one row; ``sampleBy`` is only approximate. Fold sizes differ by at most one row, per
    class and overall. Rows are ordered by a seeded hash of the unique ``key_col``, so the result
    is independent of input order and partitioning.
    """
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be from 0 to below 1, not {test_share}")
    if folds < 2:
        raise ValueError(f"folds must be at least 2, not {folds}")
    order_by = [label_col, xxhash64(lit(seed), key_col), key_col]
    numbered_df = with_global_row_number(
        filter_labelled_rows(df, label_col), order_by, "_number"
    )
    class_counts = dict.fromkeys(CLASSES, 0) | dict(
        numbered_df.groupBy(label_col).count().collect()
    )
    test_counts = _test_counts_by_class(class_counts, test_share)

    def value_by_class(negative: int, positive: int) -> Column:
        return when(col(label_col) == 0, negative).otherwise(positive)

    # The first rows of each class are test rows. The rest go to folds round-robin, across classes.
    row_number = col("_number")
    is_test = row_number <= value_by_class(
        test_counts[0], class_counts[0] + test_counts[1]
    )
    train_index = (
        row_number - 1 - value_by_class(test_counts[0], test_counts[0] + test_counts[1])
    )
    split_columns = {
        "subset": when(is_test, TEST).otherwise(TRAIN),
        "fold": when(~is_test, train_index % folds).cast("int"),
    }
    return numbered_df.withColumns(split_columns).drop("_number")


def stratified_sample(
    df: DataFrame,
    key_col: str,
    label_col: str,
    class_counts: Mapping[int, int],
    max_rows: int,
    seed: int = 42,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled rows, given the input's ``class_counts``.

    Each class is sampled proportionally, with at least one row, by taking the smallest seeded
    hashes of the unique ``key_col``. The sample is independent of input order and partitioning.
    """
    total = sum(class_counts.values())
    if total <= max_rows:
        return df
    minority, majority = sorted(CLASSES, key=lambda label: class_counts.get(label, 0))
    n_minority = math.ceil(Fraction(max_rows * class_counts.get(minority, 0), total))
    order_by = [xxhash64(lit("sample"), lit(seed), key_col), key_col]
    minority_df, majority_df = (
        df.filter(col(label_col) == label).orderBy(*order_by)
        for label in (minority, majority)
    )
    return minority_df.limit(n_minority).union(majority_df.limit(max_rows - n_minority))


def _test_counts_by_class(
    class_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    n_rows = sum(class_counts.values())
    n_test = math.ceil(n_rows * Fraction(str(test_share)))
    n_positive = round(Fraction(n_test * class_counts[1], n_rows)) if n_rows else 0
    return {0: n_test - n_positive, 1: n_positive}

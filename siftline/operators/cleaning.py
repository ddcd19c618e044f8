"""Null imputation and outlier clipping. Rows are never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import TimestampNTZType

from siftline.functions.numeric import clip, stack_numbers
from siftline.functions.times import from_epoch_seconds, to_epoch_seconds
from siftline.operators.joins import LookupTable
from siftline.operators.quantiles import (
    DEFAULT_RANK_ERROR,
    MEDIAN,
    OUTER_QUARTILES,
    Distribution,
    estimate_quantiles,
)

IQR_MULTIPLIER = 1.5

Quartiles = Mapping[str, Sequence[float] | Sequence[Column]]


@dataclass(frozen=True)
class NumericCleaner:
    """A DataFrame paired with the distribution of the numeric columns being cleaned.

    Each step needs statistics on the previous step's output. Applying every step to both the
    distribution and the DataFrame provides them all from a single scan::

        NumericCleaner.of(orders, ["price"], by=["category"]).fill_group_medians().winsorize()
    """

    rows: DataFrame
    distribution: Distribution

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> NumericCleaner:
        """Build a cleaner by scanning numeric or ``timestamp_ntz`` columns, grouped by ``by``.

        ``weight`` names a column of frequency weights. By default, each row counts once.
        """
        epoch_seconds = {
            name: to_epoch_seconds(col(name))
            for name in columns
            if _is_timestamp_ntz(df, name)
        }
        return cls(
            df, Distribution.of(df.withColumns(epoch_seconds), columns, by, weight)
        )

    def fill_group_medians(
        self, columns: Sequence[str] | None = None
    ) -> NumericCleaner:
        """Fill nulls with the group median. Rows with a null group key are left unchanged."""
        by = list(self.distribution.by)
        aliases = {
            name: f"_median_{name}" for name in columns or self.distribution.columns
        }
        agg_exprs = (
            F.max(when(col("column_name") == name, col("quantiles")[0])).alias(alias)
            for name, alias in aliases.items()
        )
        medians_df = (
            self.distribution.quantiles(MEDIAN)
            .dropna(subset=by)
            .groupBy(by)
            .agg(*agg_exprs)
        )
        lookup = LookupTable(medians_df, by)
        fill_values = {name: col(alias) for name, alias in aliases.items()}
        filled_df = _fill_nulls(lookup.attach(self.rows), fill_values).drop(
            *aliases.values()
        )
        return NumericCleaner(filled_df, self.distribution.filled(fill_values, lookup))

    def fill_overall_medians(self) -> NumericCleaner:
        """Fill nulls with the overall column median, taking earlier imputations into account."""
        medians = self.distribution.overall(MEDIAN)
        fill_values = {name: lit(median) for name, (median,) in medians.items()}
        return NumericCleaner(
            _fill_nulls(self.rows, fill_values), self.distribution.filled(fill_values)
        )

    def winsorize(
        self, columns: Sequence[str] | None = None, width: float = IQR_MULTIPLIER
    ) -> DataFrame:
        """Return the DataFrame with ``columns`` clipped to IQR bounds from exact quartiles."""
        quartiles = self.distribution.overall(OUTER_QUARTILES)
        selected = {
            name: quartiles[name] for name in columns or quartiles if name in quartiles
        }
        return clip_iqr_outliers(self.rows, selected, width)

    def winsorize_within(
        self, by: Sequence[str], width: float = IQR_MULTIPLIER
    ) -> DataFrame:
        """Winsorize with per-group bounds. ``by`` must be a subset of the grouping columns."""
        aliases = {name: f"_quartiles_{name}" for name in self.distribution.columns}
        agg_exprs = (
            F.max(when(col("column_name") == name, col("quantiles"))).alias(alias)
            for name, alias in aliases.items()
        )
        quartiles_df = (
            self.distribution.pooled(by)
            .quantiles(OUTER_QUARTILES)
            .groupBy(by)
            .agg(*agg_exprs)
        )
        quartiles = {
            name: (col(alias)[0], col(alias)[1]) for name, alias in aliases.items()
        }
        joined_df = LookupTable(quartiles_df, by).attach(self.rows)
        return clip_iqr_outliers(joined_df, quartiles, width).drop(*aliases.values())


def impute_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group median, then any remaining with the resulting column's median."""
    return (
        NumericCleaner.of(df, columns, by)
        .fill_group_medians()
        .fill_overall_medians()
        .rows
    )


def impute_median_time(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in a ``timestamp_ntz`` column with its median, which may be interpolated."""
    return NumericCleaner.of(df, [column]).fill_overall_medians().rows


def impute_nonpositive(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Treat zero and negative values as missing and impute them from the positive ones."""
    masked_df = df.withColumn(column, when(col(column) > 0, col(column)))
    return impute_medians(masked_df, [column], by)


def winsorize(
    df: DataFrame, columns: Sequence[str], width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each column to ``width`` interquartile ranges beyond its exact quartiles."""
    return NumericCleaner.of(df, columns).winsorize(width=width)


def estimate_outer_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> Quartiles:
    """Estimate each column's first and third quartiles in one pass, omitting all-null columns."""
    stacked_df = df.select(stack_numbers(columns).alias("column_name", "value"))
    estimates_df = estimate_quantiles(
        stacked_df, "value", OUTER_QUARTILES, ["column_name"], rank_error
    )
    return dict(estimates_df.select("column_name", "quantiles").collect())


def clip_iqr_outliers(
    df: DataFrame, quartiles: Quartiles, width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each named column to ``width`` interquartile ranges beyond the given quartiles."""
    return df.withColumns(
        {
            name: clip(col(name), q1 - width * (q3 - q1), q3 + width * (q3 - q1))
            for name, (q1, q3) in quartiles.items()
        }
    )


def _is_timestamp_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampNTZType)


def _fill_nulls(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(
                name,
                from_epoch_seconds(value) if _is_timestamp_ntz(df, name) else value,
            )
            for name, value in fill_values.items()
        }
    )

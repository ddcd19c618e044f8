"""Zero-filled cross-tabulations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull

from siftline.functions.text import deduplicate_column_names
from siftline.operators.joins import LookupTable
from siftline.operators.ranking import with_global_row_number
from siftline.workspace import checkpoint, get_shuffle_partitions

PIVOT_MAX_VALUES_SETTING = "spark.sql.pivotMaxValues"


@dataclass(frozen=True)
class CrossTab:
    """Sparse ``sums`` by row and column key, with the numbered pivot values in ``headings``."""

    sums: DataFrame
    headings: DataFrame
    row_key: str
    column_key: str

    @classmethod
    def of(
        cls, df: DataFrame, row_key: str, column_key: str, value_col: str
    ) -> CrossTab:
        """Sum ``value_col`` by both keys in one scan, excluding rows where either key is null."""
        sums = checkpoint(
            df.dropna(subset=[row_key, column_key])
            .groupBy(row_key, column_key)
            .agg(F.sum(value_col).alias("_sum"))
        )
        headings = with_global_row_number(
            sums.select(column_key).distinct(), [column_key], "_column_no"
        )
        return cls(sums, headings, row_key, column_key)

    def long(self, value_name: str) -> DataFrame:
        """Return the long format, one row per cell, for any number of row keys and pivot values."""
        column_numbers = sequence(lit(1), lit(self.headings.count()))
        grid_df = (
            self.sums.select(self.row_key)
            .distinct()
            .repartition(get_shuffle_partitions(self.sums.sparkSession), self.row_key)
            .withColumn("_column_no", explode(column_numbers))
        )
        keys = [self.row_key, self.column_key]
        return (
            LookupTable(self.headings, ["_column_no"])
            .attach(grid_df)
            .join(self.sums, keys, "left")
            .select(*keys, zeroifnull("_sum").alias(value_name))
        )

    def wide(self) -> DataFrame:
        """Return the wide format, with one row per row key and one column per pivot value.

        Column names are case-insensitive, so colliding names get a numeric suffix:
        ``Toys``, ``toys (2)``.
        """
        return self._columns(1, self.headings.count())

    def wide_blocks(self) -> Iterator[DataFrame]:
        """Yield the wide format in blocks of at most ``spark.sql.pivotMaxValues`` pivot columns.

        Every block has all row keys, so together they cover the full table regardless of its width.
        """
        block_size = int(self.sums.sparkSession.conf.get(PIVOT_MAX_VALUES_SETTING))
        for first in range(1, max(self.headings.count(), 1) + 1, block_size):
            yield self._columns(first, first + block_size - 1)

    def _columns(self, first: int, last: int) -> DataFrame:
        in_block = col("_column_no").between(first, last)
        lookup = LookupTable(self.headings.filter(in_block), [self.column_key])
        headings = sorted(lookup.table.select("_column_no", self.column_key).collect())
        pivoted_df = (
            lookup.attach(self.sums)
            .groupBy(self.row_key)
            .pivot("_column_no", [number for number, _ in headings])
            .agg(F.first("_sum"))
        )
        names = deduplicate_column_names(
            [self.row_key, *(str(heading) for _, heading in headings)]
        )
        return pivoted_df.fillna(0, pivoted_df.columns[1:]).toDF(*names)

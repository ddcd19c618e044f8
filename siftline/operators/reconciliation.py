"""Key-based reconciliation of two tables within a numeric tolerance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, first, lit, struct, when
from pyspark.sql.types import FractionalType

from siftline.functions.numeric import finite_or_null
from siftline.functions.text import concat_matching_names

MATCH = "match"


@dataclass(frozen=True)
class Tolerance:
    """Absolute and relative tolerances for numeric comparisons."""

    absolute: float = 1e-6
    relative: float = 1e-5

    def accepts(self, value: Column, target: Column) -> Column:
        """Return whether ``|value - target| <= absolute + relative * |target|``; never null."""
        margin = self.absolute + self.relative * F.abs(finite_or_null(target))
        return coalesce(F.abs(value - target) <= margin, lit(False))


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return one row per key with ``n_<side>`` for both sides, a ``verdict`` and ``differing``.

    The verdict is ``only_<side>``, ``repeated``, ``differs`` or ``match``. Keys and values use
    null-safe equality. Fractional columns must match within the tolerance, and others exactly.
    The inputs are unioned and aggregated rather than joined, so duplicate keys cause no fan-out.
    """
    union_df = left.select(*keys, *columns, lit(True).alias("_is_left")).unionByName(
        right.select(*keys, *columns, lit(False).alias("_is_left"))
    )
    agg_exprs = []
    for side, side_filter in zip(sides, (col("_is_left"), ~col("_is_left"))):
        agg_exprs.append(count_if(side_filter).alias(f"n_{side}"))
        agg_exprs.append(
            first(when(side_filter, struct(*columns)), True).alias(f"_{side}")
        )

    def is_mismatch(name: str) -> Column:
        left_value, right_value = (col(f"_{side}")[name] for side in sides)
        if isinstance(union_df.schema[name].dataType, FractionalType):
            return ~(
                left_value.eqNullSafe(right_value)
                | tolerance.accepts(left_value, right_value)
            )
        return ~left_value.eqNullSafe(right_value)

    n_left, n_right = (col(f"n_{side}") for side in sides)
    is_one_to_one = (n_left == 1) & (n_right == 1)
    differing = concat_matching_names(
        {name: is_one_to_one & is_mismatch(name) for name in columns}
    )
    verdict = (
        when(n_right == 0, f"only_{sides[0]}")
        .when(n_left == 0, f"only_{sides[1]}")
        .when(~is_one_to_one, "repeated")
        .when(col("differing") != "", "differs")
        .otherwise(MATCH)
    )
    return (
        union_df.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("differing", differing)
        .select(*keys, n_left, n_right, verdict.alias("verdict"), "differing")
    )

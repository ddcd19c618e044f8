"""Table-level data quality checks that must pass before publishing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from siftline.errors import InvariantError


def count_violations(
    df: DataFrame,
    stage: str,
    conditions: Mapping[str, Column],
    same_size_as: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that match each named violation condition, in one pass.

    Returns ``stage``, ``check_name``, ``violations`` and ``passed``. If ``same_size_as`` is given,
    a ``row_count`` check reports the absolute difference between the two row counts.
    """
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    if same_size_as is not None:
        counts["row_count"] = F.abs(F.count("*") - same_size_as.count())
    entries = (struct(lit(name), count) for name, count in counts.items())
    return (
        df.agg(array(*entries).alias("entries"))
        .select(
            lit(stage).alias("stage"),
            inline("entries").alias("check_name", "violations"),
        )
        .withColumn("passed", col("violations") == 0)
    )


def enforce_invariants(checks_df: DataFrame) -> None:
    """Raise ``InvariantError`` listing any failed checks in a ``count_violations`` result."""
    failed = checks_df.filter(~col("passed")).collect()
    if failed:
        raise InvariantError(
            {f"{row.stage}.{row.check_name}": row.violations for row in failed}
        )

"""Data profiling for CSV files with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession

from siftline.operators.profiling import profile_table
from siftline.sources.csv_files import read_inferred_csv


def run_csv_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each column: inferred type, missing value count and, if numeric, distribution."""
    return profile_table(read_inferred_csv(spark, input_dir))

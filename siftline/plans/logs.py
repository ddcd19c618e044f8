"""Web access logs: request counts, 5xx error rates and the top paths and IP addresses.

Log fields are used as is, without parsing or trimming. Nulls are treated as empty strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    stack,
    when,
    zeroifnull,
)

from siftline.errors import require_at_least_one
from siftline.functions.numeric import percent
from siftline.functions.parsing import empty_to_null, null_to_empty, parse_decimal
from siftline.functions.times import iso_day, iso_hour
from siftline.operators.counting import (
    TOTAL,
    count_dimensions,
    ensure_total,
    find_heavy_hitters,
)
from siftline.operators.groups import fill_with_median, transform_by_group
from siftline.operators.ranking import rank_top_n_per_group
from siftline.sources.csv_files import parse_lines, read_typed_csv, write_csv
from siftline.sources.csv_records import read_lines
from siftline.sources.tables import ACCESS_LOGS
from siftline.workspace import checkpoint, scratch_path

REQUIRED_COLUMNS = ("ip", "ts", "path", "status")
ALIASES = {"ts": "timestamp"}

DIMENSIONS = ("status", "path", "hour", "ip")
TOP_N_DIMENSIONS = ("path", "ip")
TOP_N = 5
HEAVY_HITTER_SHARE = 0.002


def read_logs(spark: SparkSession, log_dir: str, time_column: str = "ts") -> DataFrame:
    """Read CSV logs. Without a ``line_no`` column, lines are numbered in the order read."""
    required_cols = [time_column if name == "ts" else name for name in REQUIRED_COLUMNS]
    aliases = ALIASES if time_column == "ts" else None
    logs = parse_lines(
        read_lines(spark, log_dir), required_cols, ["line_no"], aliases, "line_no"
    )
    logs = logs.toDF(*REQUIRED_COLUMNS, "line_no")
    return logs.withColumn("line_no", col("line_no").try_cast("bigint"))


def extract_log_dimensions(logs: DataFrame) -> DataFrame:
    """Select ``line_no`` and the grouping dimensions, with null dimensions as empty strings."""
    ts = null_to_empty(col("ts"))
    return logs.select(
        "line_no",
        *(null_to_empty(col(name)).alias(name) for name in ("status", "path", "ip")),
        iso_day(ts).alias("log_day"),
        iso_hour(ts).alias("hour"),
    )


def is_server_error(status: Column) -> Column:
    """Return whether a status code string is in the 5xx class."""
    return status.startswith("5")


def count_errors(logs: DataFrame, *by: str) -> DataFrame:
    """Count requests and server errors, grouped by columns of ``extract_log_dimensions``."""
    error_count = count_if(is_server_error(col("status")))
    return (
        extract_log_dimensions(logs)
        .groupBy(*by)
        .agg(count("*").alias("cnt"), error_count.alias("errors_5xx"))
    )


def with_error_rate(counts: DataFrame) -> DataFrame:
    """Add ``error_pct`` to the output of ``count_errors``, or to a rollup of it."""
    return counts.withColumn("error_pct", percent(col("errors_5xx"), col("cnt")))


def compute_error_rates(logs: DataFrame, *by: str) -> DataFrame:
    """Return request count, 5xx count and 5xx percentage, grouped by the given log dimensions."""
    return with_error_rate(count_errors(logs, *by))


def summarize_logs(logs: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Build all report sections in a single pass over the logs.

    The sections are ``total``, ``error_5xx`` (with ``pct``), ``hour``, ``top_path`` and ``top_ip``.
    The last two include a rank in ``place``, with ties broken by first occurrence.
    """
    require_at_least_one(top_n=top_n)
    counts = checkpoint(
        count_dimensions(extract_log_dimensions(logs), DIMENSIONS, position="line_no")
    )
    dimension = col("dimension")

    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("cnt"))))

    total_count = count_where(dimension == TOTAL)
    error_count = count_where((dimension == "status") & is_server_error(col("item")))
    total_row = (lit("total"), col("total"), lit(None))
    error_row = (
        lit("error_5xx"),
        col("errors"),
        zeroifnull(percent(col("errors"), col("total"))),
    )
    totals = counts.agg(total_count.alias("total"), error_count.alias("errors")).select(
        stack(lit(2), *total_row, *error_row).alias("section", "cnt", "pct"),
        lit("").alias("item"),
    )
    hourly_counts = counts.filter(dimension == "hour").select(
        dimension.alias("section"), "item", "cnt"
    )
    top_items = _top_n_per_dimension(counts, [], top_n).select(
        concat(lit("top_"), dimension).alias("section"), "item", "place", "cnt"
    )
    return (
        totals.unionByName(hourly_counts, allowMissingColumns=True)
        .unionByName(top_items, allowMissingColumns=True)
        .select("section", "item", "place", "cnt", "pct")
    )


def run_log_report(
    spark: SparkSession, log_dir: str, top_n: int = TOP_N, time_column: str = "ts"
) -> DataFrame:
    """Summarize a directory of CSV logs: totals, 5xx rate, hourly counts and top paths and IPs."""
    return summarize_logs(read_logs(spark, log_dir, time_column), top_n)


def _top_n_per_dimension(
    counts: DataFrame, group_cols: list[str], top_n: int
) -> DataFrame:
    candidates = counts.filter(col("dimension").isin(*TOP_N_DIMENSIONS))
    order_by = [desc("cnt"), "first_seen", "item"]
    return rank_top_n_per_group(candidates, [*group_cols, "dimension"], order_by, top_n)


def log_multi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests in total and by status, path, hour and IP address, in long format."""
    counts = count_dimensions(
        extract_log_dimensions(ACCESS_LOGS.load(spark, data_dir)), DIMENSIONS
    )
    return ensure_total(checkpoint(counts))


def log_path_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5xx error rate for each requested path."""
    return compute_error_rates(ACCESS_LOGS.load(spark, data_dir), "path")


def log_daily_leaders(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Return the top N paths and IP addresses per day, with their share of that day's requests."""
    dimensions = extract_log_dimensions(ACCESS_LOGS.load(spark, data_dir))
    counts = checkpoint(
        count_dimensions(dimensions, TOP_N_DIMENSIONS, ["log_day"], "line_no")
    )
    daily_totals = counts.filter(col("dimension") == TOTAL).select(
        "log_day", col("cnt").alias("total")
    )
    return (
        _top_n_per_dimension(counts, ["log_day"], top_n)
        .join(daily_totals, "log_day")
        .withColumn("pct", percent(col("cnt"), col("total")))
        .select("log_day", "dimension", "place", "item", "cnt", "pct")
    )


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter IP addresses by share of requests, without counting every address."""
    heavy_hitters = find_heavy_hitters(
        ACCESS_LOGS.load(spark, data_dir), null_to_empty(col("ip")), share
    )
    return heavy_hitters.withColumnRenamed("item", "ip")


def fill_response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing response sizes with the median size for the same path."""
    sizes = ACCESS_LOGS.load(spark, data_dir).withColumns(
        {"path": empty_to_null(col("path")), "bytes": parse_decimal(col("bytes"))}
    )
    imputed_df = transform_by_group(
        sizes, ["path"], "bytes", fill_with_median, "filled_bytes"
    )
    return imputed_df.select("line_no", "filled_bytes")


def export_logs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs as CSV files to the ``logs_csv`` directory and read them back."""
    csv_dir = f"{output_dir or scratch_path(spark, 'log-export')}/logs_csv"
    write_csv(ACCESS_LOGS.load(spark, data_dir), csv_dir)
    return read_typed_csv(spark, csv_dir, ACCESS_LOGS.schema)

"""Sales report: KPIs and top categories of the order feed, stored as timestamped snapshots.

The cleaning rules intentionally differ from those of the order analysis. Only prices are imputed,
and only with the category median. Amounts are gross, with no floor or rounding applied. The report
is not published if a required value is still null after imputation.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    first,
    format_number,
    lit,
    when,
)

from siftline.errors import IncompleteOrdersError, require_at_least_one, require_columns
from siftline.functions.numeric import money_sum, nan_to_null, round_half_even
from siftline.functions.parsing import empty_to_null, null_to_empty, parse_decimal
from siftline.operators.cleaning import (
    NumericCleaner,
    clip_iqr_outliers,
    estimate_outer_quartiles,
)
from siftline.operators.joins import LookupTable
from siftline.operators.quantiles import DEFAULT_RANK_ERROR, MEDIAN, estimate_quantiles
from siftline.operators.ranking import rank_top_n
from siftline.plans.order_cleaning import CLIPPED_COLUMNS, REQUIRED_COLUMNS
from siftline.sources.batch_tables import BatchTable, date_to_batch_id
from siftline.sources.csv_files import read_text_csv
from siftline.sources.tables import ORDER_FEED
from siftline.workspace import checkpoint, scratch_path, materialize_as_parquet

logger = logging.getLogger(__name__)

METRIC_COLUMNS = (
    "place",
    "category",
    "category_amount",
    "total_amount",
    "order_count",
    "avg_order_amount",
)
SNAPSHOT_SCHEMA = (
    "title string, run_stamp string, as_of date, place int, category string, "
    "category_amount double, total_amount double, order_count bigint, avg_order_amount double, "
    "run_time_text string, category_amount_text string, total_amount_text string, "
    "order_count_text string, avg_order_amount_text string"
)

ORDER_COUNT_KEYS = ("category", "quantity", "unit_price")
ORDER_COUNT_SCHEMA = (
    "category string, quantity double, unit_price double, n_orders bigint"
)

# Timestamp formats for the run stamp and for display, and the display precision of each metric.
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S_%f"
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
DISPLAY_DECIMALS = {
    "category_amount": 1,
    "total_amount": 0,
    "order_count": 0,
    "avg_order_amount": 1,
}

_MAX_DAILY_RUN_NO = date_to_batch_id(date.max)


def utc_now() -> datetime:
    """Return the current time in UTC, which is unaffected by daylight saving changes."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class ReportSettings:
    """Report title, number of top categories, and the clock used for run timestamps."""

    title: str = "Daily sales report"
    top_n: int = 10
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self) -> None:
        require_at_least_one(top_n=self.top_n)


def cast_report_columns(orders: DataFrame) -> DataFrame:
    """Cast string or numeric quantity and price to double, and set empty categories to null."""
    require_columns(orders.columns, REQUIRED_COLUMNS)
    dtypes = dict(orders.dtypes)

    def to_double(name: str) -> Column:
        if dtypes[name] == "string":
            return parse_decimal(col(name))
        return nan_to_null(col(name).cast("double"))

    numeric_columns = {name: to_double(name) for name in CLIPPED_COLUMNS}
    return orders.withColumns(
        {**numeric_columns, "category": empty_to_null(col("category"))}
    )


def gross_amount() -> Column:
    """Return the order amount before any discount."""
    return col("quantity") * col("unit_price")


def prepare_orders(orders: DataFrame, weight: str | None = None) -> DataFrame:
    """Impute prices with category medians, winsorize price and quantity, and add gross ``amount``.

    ``orders`` must already be typed. ``weight`` names an optional column of order counts per row.
    """
    return (
        NumericCleaner.of(orders, CLIPPED_COLUMNS, ["category"], weight)
        .fill_group_medians(["unit_price"])
        .winsorize()
        .withColumn("amount", gross_amount())
    )


def aggregate_order_counts(orders: DataFrame, *by: str) -> DataFrame:
    """Count raw orders by ``by`` plus category, quantity and price, the report's only inputs."""
    return (
        cast_report_columns(orders)
        .groupBy(*by, *ORDER_COUNT_KEYS)
        .agg(count("*").alias("n_orders"))
    )


def merge_order_counts(order_counts: DataFrame) -> DataFrame:
    """Sum the partial counts from several ``aggregate_order_counts`` results."""
    return order_counts.groupBy(*ORDER_COUNT_KEYS).agg(
        F.sum("n_orders").alias("n_orders")
    )


def build_report(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` categories by amount, with the overall KPIs on every row.

    ``orders`` holds raw rows or pre-aggregated order counts. Raises ``IncompleteOrdersError`` if it
    is empty or any order has a null category or amount.
    """
    require_at_least_one(top_n=top_n)
    is_aggregated = orders.columns == [*ORDER_COUNT_KEYS, "n_orders"]
    order_counts = (
        orders if is_aggregated else checkpoint(aggregate_order_counts(orders))
    )
    weight = col("n_orders")
    is_incomplete = col("category").isNull() | col("amount").isNull()
    category_totals = checkpoint(
        prepare_orders(order_counts, weight="n_orders")
        .groupBy("category")
        .agg(
            money_sum(col("amount"), weight).alias("category_amount"),
            F.sum(weight).alias("n_rows"),
            F.sum(when(is_incomplete, weight)).alias("n_incomplete"),
        )
    )
    total_amount, n_rows, n_incomplete = category_totals.agg(
        money_sum(col("category_amount")), F.sum("n_rows"), F.sum("n_incomplete")
    ).first()
    if not n_rows:
        raise IncompleteOrdersError("there are no orders")
    if n_incomplete:
        raise IncompleteOrdersError(
            f"{n_incomplete} orders lack a category, a quantity or a price"
        )
    top_categories = rank_top_n(
        category_totals, [desc("category_amount"), "category"], top_n
    )
    kpis = {
        "total_amount": round_half_even(lit(total_amount)),
        "order_count": lit(n_rows).cast("bigint"),
        "avg_order_amount": round_half_even(lit(total_amount / n_rows), 1),
    }
    return top_categories.withColumns(kpis).select(*METRIC_COLUMNS)


def snapshot_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the snapshot table, which has one batch per run."""
    return BatchTable(spark, f"{output_dir}/snapshots", SNAPSHOT_SCHEMA)


def publish_report(
    orders: DataFrame,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
    run_no: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append a report snapshot and return its stored rows.

    Idempotent per ``run_no``: an existing snapshot is left unchanged. ``run_no`` defaults to the
    next number above the range used by date-based and streaming batch IDs, so it cannot collide
    with either.
    """
    snapshots = snapshot_table(orders.sparkSession, output_dir)
    published_runs = snapshots.batches()
    run_no = max([_MAX_DAILY_RUN_NO, *published_runs]) + 1 if run_no is None else run_no
    if run_no not in published_runs:
        snapshots.write(
            run_no,
            with_snapshot_columns(
                build_report(orders, settings.top_n), settings, as_of
            ),
        )
    return snapshots.read([run_no])


def with_snapshot_columns(
    metrics: DataFrame, settings: ReportSettings, as_of: date | None = None
) -> DataFrame:
    """Add the title, run timestamp, as-of date and display-formatted metrics."""
    now = settings.clock()
    snapshot_columns = {
        "title": lit(settings.title),
        "run_stamp": lit(now.strftime(RUN_STAMP_FORMAT)),
        "run_time_text": lit(now.strftime(RUN_TIME_FORMAT)),
        "as_of": lit(as_of).cast("date"),
    }
    for name, decimals in DISPLAY_DECIMALS.items():
        snapshot_columns[f"{name}_text"] = format_number(name, decimals)
    return metrics.withColumns(snapshot_columns)


def try_publish_report(
    orders: DataFrame,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
    run_no: int | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Call ``publish_report``; on ``IncompleteOrdersError``, log a warning and return no rows."""
    try:
        return publish_report(orders, output_dir, settings, run_no, as_of)
    except IncompleteOrdersError as exc:
        logger.warning("no sales report for run %s: %s", run_no, exc)
        return snapshot_table(orders.sparkSession, output_dir).read([])


def run_sales_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish a report snapshot from a directory of order CSV files."""
    orders = read_text_csv(spark, input_dir, REQUIRED_COLUMNS, optional=())
    return publish_report(orders, output_dir, settings)


def publish_after_each_delivery(
    feed: DataFrame, output_dir: str, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Backfill a snapshot for each ``delivered_on`` date that lacks one, and return all snapshots.

    The feed is read once. Each run incrementally merges new deliveries into the cumulative counts.
    """
    snapshots = snapshot_table(feed.sparkSession, output_dir)
    published_runs = snapshots.batches()
    daily_counts = materialize_as_parquet(
        aggregate_order_counts(feed, "delivered_on").sortWithinPartitions(
            "delivered_on"
        )
    )
    # Safe to collect: one row per calendar day, regardless of order volume.
    delivery_dates = sorted(
        day for (day,) in daily_counts.select("delivered_on").distinct().collect()
    )
    cumulative_counts = daily_counts.drop("delivered_on").limit(0)
    is_new = lit(True)
    for day in delivery_dates:
        if date_to_batch_id(day) not in published_runs:
            new_counts = daily_counts.filter(
                is_new & (col("delivered_on") <= day)
            ).drop("delivered_on")
            cumulative_counts = checkpoint(
                merge_order_counts(cumulative_counts.unionByName(new_counts))
            )
            is_new = col("delivered_on") > day
            try_publish_report(
                cumulative_counts,
                output_dir,
                settings,
                date_to_batch_id(day),
                as_of=day,
            )
    return snapshots.read()


def _load_prepared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_orders(cast_report_columns(ORDER_FEED.load(spark, data_dir)))


def prepare_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order rows behind the report, for auditing its metrics."""
    return (
        _load_prepared_feed(spark, data_dir)
        .withColumn("category", null_to_empty(col("category")))
        .select(
            "order_id", "delivered_on", "category", "quantity", "unit_price", "amount"
        )
    )


def daily_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report KPIs by order date, regardless of delivery date."""
    return (
        _load_prepared_feed(spark, data_dir)
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            avg("amount").alias("avg_order_amount"),
        )
    )


def sales_report_display(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the report for the stored feed and return its display-formatted metrics."""
    output_dir = output_dir or scratch_path(spark, "report")
    snapshot = try_publish_report(ORDER_FEED.load(spark, data_dir), output_dir)
    return snapshot.select(
        "title", "place", "category", *(f"{n}_text" for n in DISPLAY_DECIMALS)
    )


def sales_report_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the report snapshots as of each delivery date in the feed."""
    output_dir = output_dir or scratch_path(spark, "report")
    snapshots = publish_after_each_delivery(
        ORDER_FEED.load(spark, data_dir), output_dir
    )
    return snapshots.select("as_of", "run_stamp", *METRIC_COLUMNS)


def approx_sales_report(
    spark: SparkSession, data_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Return category totals computed with approximate quantiles, along with the estimates used."""
    orders = cast_report_columns(ORDER_FEED.load(spark, data_dir))
    medians = estimate_quantiles(
        orders.dropna(subset="category"), "unit_price", MEDIAN, ["category"], rank_error
    ).select("category", col("quantiles")[0].alias("fill_price"))
    imputed = (
        LookupTable(medians, ["category"])
        .attach(orders)
        .withColumn("unit_price", coalesce("unit_price", "fill_price"))
    )
    quartiles = estimate_outer_quartiles(imputed, CLIPPED_COLUMNS, rank_error)
    quartile_columns = (
        lit(value).cast("double").alias(f"{prefix}_{name}")
        for prefix, column in (("price", "unit_price"), ("quantity", "quantity"))
        for name, value in zip(("q1", "q3"), quartiles.get(column, (None, None)))
    )
    return (
        clip_iqr_outliers(imputed, quartiles)
        .groupBy(null_to_empty(col("category")).alias("category"))
        .agg(
            count("*").alias("order_count"),
            first("fill_price").alias("fill_price"),
            *quartile_columns,
            F.sum(gross_amount()).alias("category_amount"),
        )
    )

"""Analysis of the cleaned order export by category, region and manager."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, when, zeroifnull

from siftline.errors import InvariantError
from siftline.functions.numeric import percent, round_half_even
from siftline.functions.parsing import empty_to_null, parse_decimal
from siftline.operators.invariants import count_violations, enforce_invariants
from siftline.operators.joins import lookup_join
from siftline.operators.pivots import CrossTab
from siftline.operators.profiling import profile_table
from siftline.operators.quantiles import MEDIAN, Distribution
from siftline.operators.ranking import arg_max, get_top_n, with_rank
from siftline.operators.reconciliation import reconcile
from siftline.plans.order_cleaning import (
    ORDER_COLUMNS,
    clean_orders,
    fill_region,
    normalize_types,
    fit_order_cleaner,
    cast_order_columns,
)
from siftline.sources.csv_files import read_text_csv
from siftline.sources.sinks import save_column_blocks, save_parquet, save_tables
from siftline.sources.tables import ORDER_EXPORT, ORDER_FEED, REGION_MANAGERS
from siftline.workspace import (
    checkpoint,
    run_concurrently,
    scratch_path,
    materialize_as_parquet,
)

HIGH_VALUE_AMOUNT = 1_000_000

Managers = DataFrame | Iterable[tuple[str, str] | Mapping[str, str]]


def with_high_value_flag(
    orders: DataFrame, threshold: float = HIGH_VALUE_AMOUNT
) -> DataFrame:
    """Set ``flag`` to ``high_value`` where ``amount`` exceeds the threshold, otherwise null."""
    return orders.withColumn("flag", when(col("amount") > threshold, "high_value"))


def attach_managers(orders: DataFrame, managers: Managers) -> DataFrame:
    """Look up each region's ``manager`` in a DataFrame or in ``(region, manager)`` records."""
    if not isinstance(managers, DataFrame):
        managers = orders.sparkSession.createDataFrame(
            list(managers), REGION_MANAGERS.schema
        )
    return lookup_join(orders, managers.select(REGION_MANAGERS.columns), ["region"])


def count_orders_by_amount(cleaned: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate cleaned orders by region, category and amount for downstream summaries."""
    price = col("unit_price")
    return cleaned.groupBy("region", "category", "amount", *extra_keys).agg(
        F.count("*").alias("n_rows"),
        count_if(price.isNull()).alias("n_without_price"),
        count_if(price < 0).alias("n_negative_prices"),
        F.max(price).alias("max_unit_price"),
        F.max("quantity").alias("max_quantity"),
    )


def audit_cleaning(profile: DataFrame, order_counts: DataFrame) -> DataFrame:
    """Compare region and price null counts, and maximum values, before and after cleaning.

    ``profile`` is the output of ``profile_table`` for the typed orders, and ``order_counts`` is
    the output of ``count_orders_by_amount`` for the cleaned orders.
    """

    def sum_metric(metric: str, *columns: str) -> Column:
        return F.sum(when(col("column_name").isin(*columns), col(metric)))

    before = profile.agg(
        lit("before").alias("stage"),
        F.max("n_rows").alias("n_rows"),
        sum_metric("n_missing", "region", "unit_price").alias("n_missing"),
        sum_metric("max_value", "unit_price").alias("max_unit_price"),
        sum_metric("max_value", "quantity").alias("max_quantity"),
    )
    max_values = (F.max("max_unit_price"), F.max("max_quantity"))
    return before.union(
        order_counts.agg(lit("after"), _count_orders(), _count_missing(), *max_values)
    )


def summarize_categories(order_counts: DataFrame) -> DataFrame:
    """Return the count, mean, median and total amount per category, ranked by descending total."""
    order_counts = order_counts.dropna(subset="category")
    medians = Distribution.of(
        order_counts, ["amount"], ["category"], weight="n_rows"
    ).quantiles(MEDIAN)
    summary = (
        order_counts.groupBy("category")
        .agg(
            _count_orders(col("amount").isNotNull()).alias("cnt"),
            _sum_amounts().alias("total"),
        )
        .join(medians, "category", "left")
        .select(
            "category",
            "cnt",
            round_half_even(try_divide("total", "cnt"), 1).alias("avg_amount"),
            round_half_even(col("quantiles")[0], 1).alias("median_amount"),
            round_half_even(zeroifnull("total"), 1).alias("total_amount"),
        )
    )
    return with_rank(summary, [desc("total_amount"), "category"])


def cross_tabulate(cleaned: DataFrame) -> CrossTab:
    """Sum the amounts by region and category."""
    return CrossTab.of(cleaned, "region", "category", "amount")


def save_cross_tab(cleaned: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the long (``region_category``) and wide (``region_category_wide``) crosstabs."""
    cross_tab = cross_tabulate(cleaned)
    path = f"{output_dir}/region_category"
    long_df, wide_df = run_concurrently(
        cleaned.sparkSession,
        [
            lambda: save_parquet(cross_tab.long("total_amount"), path),
            lambda: save_column_blocks(cross_tab.wide_blocks(), f"{path}_wide"),
        ],
    )
    return {"region_category": long_df, "region_category_wide": wide_df}


def verify_cleaning(order_counts: DataFrame, rows_in: int) -> None:
    """Raise ``InvariantError`` on null regions or prices, negative prices or a row count change."""
    violations = order_counts.agg(
        _count_orders(col("region").isNull()).alias("missing_region"),
        F.sum("n_without_price").alias("missing_unit_price"),
        F.sum("n_negative_prices").alias("negative_price"),
        F.abs(_count_orders() - rows_in).alias("row_count"),
    ).first()
    if failed := {
        f"cleaned.{name}": count for name, count in violations.asDict().items() if count
    }:
        raise InvariantError(failed)


def compute_control_totals(
    rows_in: int, missing_before: int, order_counts: DataFrame
) -> DataFrame:
    """Return one row of control totals for verifying that the analysis is complete.

    ``order_counts`` must include the ``manager`` and ``flag`` columns.
    """
    category_totals = order_counts.groupBy("category").agg(
        _count_orders().alias("n_orders"),
        _count_missing().alias("n_missing"),
        _sum_amounts().alias("total"),
        _count_orders(col("manager").isNull()).alias("unassigned"),
        _count_orders(col("flag").isNotNull()).alias("high_value"),
    )
    return category_totals.agg(
        lit(rows_in).cast("bigint").alias("rows_in"),
        zeroifnull(F.sum("n_orders")).alias("rows_out"),
        lit(missing_before).cast("bigint").alias("missing_before"),
        zeroifnull(F.sum("n_missing")).alias("missing_after"),
        F.count("category").alias("n_categories"),
        arg_max("category", "total").alias("top_category"),
        F.sum("total").alias("total_amount"),
        zeroifnull(F.sum("unassigned")).alias("unassigned_rows"),
        zeroifnull(F.sum("high_value")).alias("high_value_rows"),
    )


def run_sales_analysis(
    spark: SparkSession, input_dir: str, managers: Managers, output_dir: str
) -> dict[str, DataFrame]:
    """Profile, clean and summarise a CSV export, and return the saved tables by name.

    The tables are ``orders``, ``profile``, ``cleaning_audit``, ``category_summary``,
    ``region_category``, ``region_category_wide`` and ``control``. No output is written if cleaning
    leaves null regions, null prices or negative prices, or changes the row count.

    The job makes five passes over the data: parsing, computing value counts, profiling,
    pre-aggregating the cleaned orders for the checks and summaries, and writing those orders.
    """
    typed = materialize_as_parquet(
        cast_order_columns(read_text_csv(spark, input_dir, ORDER_COLUMNS))
    )
    cleaner = fit_order_cleaner(typed)

    def clean_and_aggregate() -> tuple[DataFrame, DataFrame]:
        orders = attach_managers(
            with_high_value_flag(clean_orders(typed, cleaner)), managers
        )
        return orders, checkpoint(count_orders_by_amount(orders, "manager", "flag"))

    def profile_orders() -> DataFrame:
        return checkpoint(
            profile_table(typed.select(*ORDER_COLUMNS), known=cleaner.distribution)
        )

    (orders, order_counts), profile = run_concurrently(
        spark, [clean_and_aggregate, profile_orders]
    )
    audit = audit_cleaning(profile, order_counts)
    before = audit.filter(col("stage") == "before").first()
    verify_cleaning(order_counts, before.n_rows)
    tables = {
        "orders": orders,
        "profile": profile,
        "cleaning_audit": audit,
        "control": compute_control_totals(
            before.n_rows, before.n_missing, order_counts
        ),
    }
    subtotals = order_counts.withColumn("amount", col("amount") * col("n_rows"))
    write_results = run_concurrently(
        spark,
        [
            lambda: save_tables(tables, output_dir),
            lambda: save_tables(
                {"category_summary": summarize_categories(order_counts)}, output_dir
            ),
            lambda: save_cross_tab(subtotals, output_dir),
        ],
    )
    return {name: table for result in write_results for name, table in result.items()}


def _count_orders(condition: Column | bool = True) -> Column:
    return zeroifnull(F.sum(when(lit(condition), col("n_rows"))))


def _count_missing() -> Column:
    return _count_orders(col("region").isNull()) + zeroifnull(F.sum("n_without_price"))


def _sum_amounts() -> Column:
    return F.sum(col("amount") * col("n_rows"))


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(normalize_types(spark, data_dir).drop("order_date"))


def head_rows(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the first ``top_n`` rows of the raw export."""
    return get_top_n(ORDER_EXPORT.load(spark, data_dir), ["row_no"], top_n)


def order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export before cleaning: types, missing values and distributions."""
    return profile_table(normalize_types(spark, data_dir).select(*ORDER_COLUMNS))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null counts and maximum values before and after cleaning."""
    typed = normalize_types(spark, data_dir).drop("row_no", "order_id", "order_date")
    cleaner = fit_order_cleaner(typed)
    profile = profile_table(typed, known=cleaner.distribution)
    return audit_cleaning(profile, count_orders_by_amount(clean_orders(typed, cleaner)))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cleaned amounts per category."""
    return summarize_categories(
        checkpoint(count_orders_by_amount(_load_cleaned_orders(spark, data_dir)))
    )


def region_category_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the region-by-category crosstab of cleaned amounts and return it in long format."""
    output_dir = output_dir or scratch_path(spark, "analysis")
    return save_cross_tab(_load_cleaned_orders(spark, data_dir), output_dir)[
        "region_category"
    ]


def region_category_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the cleaned amounts to one row per region and one column per category."""
    return cross_tabulate(_load_cleaned_orders(spark, data_dir)).wide()


def flag_high_value(
    spark: SparkSession,
    data_dir: str,
    scaled_region: str = "Norvale",
    factor: float = 1.1,
) -> DataFrame:
    """Flag high-value orders and add ``scaled_amount``, applying ``factor`` to one region."""
    amount = col("amount")
    scaled = when(col("region") == scaled_region, amount * factor).otherwise(amount)
    flagged = with_high_value_flag(_load_cleaned_orders(spark, data_dir))
    return flagged.select(
        "row_no", "region", "amount", "flag", scaled.alias("scaled_amount")
    )


def manager_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned orders to regional managers, and fail if the row count changes."""
    orders = attach_managers(
        _load_cleaned_orders(spark, data_dir), REGION_MANAGERS.load(spark, data_dir)
    )
    enforce_invariants(
        count_violations(
            orders, "lookup", {}, same_size_as=ORDER_EXPORT.load(spark, data_dir)
        )
    )
    return orders.select("row_no", "order_id", "region", "amount", "manager")


def lookup_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions that have orders but no manager, with their percentage of all orders."""
    orders = fill_region(normalize_types(spark, data_dir))
    return (
        orders.groupBy("region")
        .agg(F.count("*").alias("cnt"))
        .join(REGION_MANAGERS.load(spark, data_dir), "region", "left_anti")
        .withColumn("pct", percent(col("cnt"), orders.agg(F.count("*")).scalar()))
    )


def manager_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total, mean and top category per manager, including unassigned orders."""
    measures = {
        "n_rows": F.count("*"),
        "n_amounts": F.count("amount"),
        "amount": F.sum("amount"),
    }
    subtotals = (
        _load_cleaned_orders(spark, data_dir)
        .groupBy("region", "category")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return (
        attach_managers(subtotals, REGION_MANAGERS.load(spark, data_dir))
        .groupBy("manager", "category")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .groupBy("manager")
        .agg(
            F.sum("n_rows").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            try_divide(F.sum("amount"), F.sum("n_amounts")).alias("avg_amount"),
            arg_max("category", "amount").alias("top_category"),
        )
    )


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually maintained export with the order system's feed on ``order_id``."""
    feed = ORDER_FEED.load(spark, data_dir)
    export = ORDER_EXPORT.load(spark, data_dir).withColumn(
        "quantity", parse_decimal(col("quantity"))
    )
    parsed_columns = {
        "category": empty_to_null(col("category")),
        "unit_price": parse_decimal(col("unit_price")),
    }
    return reconcile(
        export.withColumns(parsed_columns),
        feed.withColumns(parsed_columns),
        keys=["order_id"],
        columns=["category", "quantity", "unit_price"],
        sides=("export", "feed"),
    )

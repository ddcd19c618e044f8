"""Type casting and cleaning for the manually maintained order export (all string columns)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, sort_array, transform

from siftline.functions.numeric import clip, is_whole, round_half_even
from siftline.functions.parsing import (
    empty_to_null,
    parse_decimal,
    parse_date_as_timestamp,
)
from siftline.operators.cleaning import (
    NumericCleaner,
    impute_median_time,
    impute_medians,
    impute_nonpositive,
    winsorize,
)
from siftline.operators.invariants import count_violations, enforce_invariants
from siftline.operators.validation import (
    NUMBER,
    TEXT,
    CheckRule,
    Field,
    Record,
    greater_than,
    is_valid,
    get_rejected_records,
    validate_text,
)
from siftline.sources.sinks import save_tables
from siftline.sources.tables import ORDER_EXPORT
from siftline.workspace import scratch_path, materialize_as_parquet

ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "quantity",
    "unit_price",
    "discount",
)
REQUIRED_COLUMNS = ("order_id", "category", "quantity", "unit_price")
LABEL_COLUMNS = ("order_id", "region", "category")
NUMERIC_COLUMNS = ("quantity", "unit_price", "discount")
CLIPPED_COLUMNS = ("quantity", "unit_price")
UNKNOWN_REGION = "Unknown"

ORDER_ROW = Record(
    Field("order_id", TEXT),
    Field("category", TEXT),
    Field("quantity", NUMBER, [CheckRule("type", "must be a whole number", is_whole)]),
    Field("unit_price", NUMBER, [greater_than(0)]),
)


def cast_order_columns(export: DataFrame) -> DataFrame:
    """Parse dates and numbers. Empty strings and unparseable values become null."""
    return export.withColumns(
        {
            **{name: empty_to_null(col(name)) for name in LABEL_COLUMNS},
            **{name: parse_decimal(col(name)) for name in NUMERIC_COLUMNS},
            "order_date": parse_date_as_timestamp(col("order_date")),
        }
    )


def fill_region(orders: DataFrame) -> DataFrame:
    """Fill null regions with ``UNKNOWN_REGION``."""
    return orders.fillna({"region": UNKNOWN_REGION})


def floor_price(orders: DataFrame) -> DataFrame:
    """Clip negative prices to zero."""
    return orders.withColumn("unit_price", clip(col("unit_price"), lower=0.0))


def net_amount() -> Column:
    """Return the order amount after discount, rounded to whole currency units."""
    return round_half_even(col("quantity") * col("unit_price") * (1 - col("discount")))


def fit_order_cleaner(orders: DataFrame) -> NumericCleaner:
    """Fit a cleaner on per-category value counts of the numeric and date columns in one scan."""
    date_columns = [name for name in orders.columns if name == "order_date"]
    return NumericCleaner.of(
        fill_region(orders), [*NUMERIC_COLUMNS, *date_columns], by=["category"]
    )


def clean_orders(orders: DataFrame, cleaner: NumericCleaner | None = None) -> DataFrame:
    """Impute nulls, clip outliers and add the net ``amount`` to typed orders, keeping every row.

    Numeric columns are imputed with the category median, falling back to the overall median.
    Negative prices are included in the medians and quartiles and only then clipped to zero. Dates
    are imputed with the overall median; ``order_date`` can be omitted if it is not needed. Pass
    ``cleaner`` to reuse the result of ``fit_order_cleaner`` for the same rows.
    """
    return (
        (cleaner or fit_order_cleaner(orders))
        .fill_group_medians(NUMERIC_COLUMNS)
        .fill_overall_medians()
        .winsorize(CLIPPED_COLUMNS)
        .transform(floor_price)
        .withColumn("amount", net_amount())
    )


def check_orders(
    orders: DataFrame,
    stage: str,
    export: DataFrame,
    non_null_columns: Sequence[str] = (),
) -> DataFrame:
    """Count negative prices, rows added or lost since export, and nulls in ``non_null_columns``."""
    violations = {f"missing_{name}": col(name).isNull() for name in non_null_columns}
    violations["negative_price"] = col("unit_price") < 0
    return count_violations(orders, stage, violations, same_size_as=export)


def split_order_rows(export: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write typed valid rows to ``valid_orders`` and raw rejects with errors to ``quarantine``."""
    validated = validate_text(export, ORDER_ROW)
    parsed_columns = {
        field.name: col("record")[field.name] for field in ORDER_ROW.fields
    }
    tables = {
        "valid_orders": validated.filter(is_valid())
        .withColumns(parsed_columns)
        .select(export.columns),
        "quarantine": get_rejected_records(validated, *export.columns),
    }
    return save_tables(tables, output_dir)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and parse its dates and numbers. Unparseable values become null."""
    return cast_order_columns(ORDER_EXPORT.load(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, and fail if the row count changes or a negative price remains."""
    export = ORDER_EXPORT.load(spark, data_dir)
    cleaned = materialize_as_parquet(clean_orders(cast_order_columns(export)))
    enforce_invariants(check_orders(cleaned, "cleaned", export))
    return cleaned


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute quantities, prices and discounts with the category median, else the overall median."""
    imputed = impute_medians(
        normalize_types(spark, data_dir), NUMERIC_COLUMNS, by=["category"]
    )
    return imputed.select("row_no", *NUMERIC_COLUMNS)


def fill_region_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing regions with a constant and missing dates with the median date."""
    typed = normalize_types(spark, data_dir).withColumn(
        "date_filled", col("order_date").isNull()
    )
    imputed = impute_median_time(fill_region(typed), "order_date")
    return imputed.select("row_no", "region", "order_date", "date_filled")


def repair_nonpositive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and non-positive prices with the median of the positive prices."""
    needs_repair = ~(col("unit_price") > 0).eqNullSafe(True)
    typed = normalize_types(spark, data_dir).withColumn("repaired", needs_repair)
    imputed = impute_nonpositive(typed, "unit_price", by=["category"])
    return imputed.select("row_no", "unit_price", "repaired")


def cap_outliers_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorize quantities and prices without imputing, and round quantities to integers."""
    capped = floor_price(winsorize(normalize_types(spark, data_dir), CLIPPED_COLUMNS))
    quantity = round_half_even(col("quantity")).try_cast("bigint")
    return capped.select("row_no", quantity.alias("quantity"), "unit_price")


def check_invariants(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check invariants before and after cleaning. With ``strict``, raise on any violation."""
    export = ORDER_EXPORT.load(spark, data_dir)
    typed = cast_order_columns(export).drop("order_date")
    non_null_columns = ["region", "category", "quantity", "unit_price"]
    checks = check_orders(typed, "typed", export, non_null_columns).union(
        check_orders(clean_orders(typed), "cleaned", export, non_null_columns)
    )
    if strict:
        enforce_invariants(checks)
    return checks


def validate_order_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the export into valid and quarantined rows, and list each row's validation errors."""
    output_dir = output_dir or scratch_path(spark, "order-rows")
    tables = split_order_rows(ORDER_EXPORT.load(spark, data_dir), output_dir)
    error_codes = transform(
        sort_array("errors"),
        lambda error: concat_ws(":", error["field"], error["kind"]),
    )
    valid_df = tables["valid_orders"].select("row_no", lit(True), lit(""))
    rejected_df = tables["quarantine"].select(
        "row_no", lit(False), array_join(error_codes, ",")
    )
    return valid_df.union(rejected_df).toDF("row_no", "is_valid", "errors")

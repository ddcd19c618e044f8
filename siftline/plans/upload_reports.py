"""Per-file sales reports for a batch of uploaded order files.

Uses the same logic as ``plans.report``, with medians and IQR bounds computed per file. These come
from a single distribution grouped by file, so a very large file is not processed by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, size, when

from siftline.functions.numeric import money_sum, round_half_even
from siftline.operators.cleaning import NumericCleaner
from siftline.operators.evaluation import ensure_parallelism
from siftline.operators.ranking import rank_top_n_per_group
from siftline.plans.order_cleaning import CLIPPED_COLUMNS, REQUIRED_COLUMNS
from siftline.plans.report import METRIC_COLUMNS, gross_amount, aggregate_order_counts
from siftline.sources.csv_documents import read_records, with_absent_columns
from siftline.workspace import checkpoint

PUBLISHED = "published"


@dataclass(frozen=True)
class UploadReports:
    """Report metrics for valid files (``figures``) and the rejected files (``refused``)."""

    figures: DataFrame
    refused: DataFrame


def report_each_file(files: DataFrame, top_n: int = 10) -> UploadReports:
    """Build an independent report for each row of ``file_id``, ``file_name`` and ``csv_text``.

    A rejected file keeps its text and gets the sorted ``absent_columns`` and the first matching
    ``outcome``: ``missing_columns``, ``no_records``, ``missing_category``, ``missing_quantity``,
    or ``missing_price`` if an entire category has no prices.
    """
    files = with_absent_columns(ensure_parallelism(files, "file_id"), REQUIRED_COLUMNS)
    has_required_columns = size("absent_columns") == 0
    orders = read_records(files.filter(has_required_columns), REQUIRED_COLUMNS)
    order_counts = checkpoint(aggregate_order_counts(orders, "file_id"))
    null_flags = {
        "category": "no_category",
        "quantity": "no_quantity",
        "unit_price": "no_price",
    }
    category_totals = checkpoint(
        NumericCleaner.of(
            order_counts, CLIPPED_COLUMNS, ["file_id", "category"], weight="n_orders"
        )
        .fill_group_medians(["unit_price"])
        .winsorize_within(["file_id"])
        .groupBy("file_id", "category")
        .agg(
            money_sum(gross_amount(), col("n_orders")).alias("category_amount"),
            F.sum("n_orders").alias("n_orders"),
            *(
                bool_or(col(name).isNull()).alias(flag)
                for name, flag in null_flags.items()
            ),
        )
    )
    total_amount = money_sum(col("category_amount"))
    order_count = F.sum("n_orders")
    file_totals = category_totals.groupBy("file_id").agg(
        when(bool_or("no_category"), "missing_category")
        .when(bool_or("no_quantity"), "missing_quantity")
        .when(bool_or("no_price"), "missing_price")
        .otherwise(PUBLISHED)
        .alias("outcome"),
        round_half_even(total_amount).alias("total_amount"),
        order_count.alias("order_count"),
        round_half_even(total_amount / order_count, 1).alias("avg_order_amount"),
    )
    sort_order = [desc("category_amount"), "category"]
    top_categories = rank_top_n_per_group(
        category_totals, ["file_id"], sort_order, top_n
    )
    metrics = top_categories.join(
        file_totals.filter(col("outcome") == PUBLISHED), "file_id"
    )
    outcome = coalesce(
        "outcome", when(has_required_columns, "no_records").otherwise("missing_columns")
    )
    file_outcomes = files.join(file_totals, "file_id", "left").select(
        *files.columns, outcome.alias("outcome")
    )
    return UploadReports(
        metrics.select("file_id", *METRIC_COLUMNS),
        file_outcomes.filter(col("outcome") != PUBLISHED),
    )

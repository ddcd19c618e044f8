"""Product ETL: fetch by key, validate, normalise and save, tracking the outcome of every key."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from siftline.fetch.calls import OUTCOME_SCHEMA, FetchPolicy
from siftline.fetch.service import (
    PRIOR_CALLS,
    Service,
    call_service,
    fetch_keys,
    build_initial_requests,
)
from siftline.functions.json_values import parse_json_strict
from siftline.functions.text import normalize_label
from siftline.operators.profiling import describe_groups
from siftline.operators.validation import (
    ERRORS_TYPE,
    NUMBER,
    TEXT,
    WHOLE_NUMBER,
    Field,
    Record,
    TransformRule,
    explode_errors,
    greater_than,
    is_valid,
    get_rejected_records,
    get_valid_records,
    validate_json,
)
from siftline.plans.collection import (
    KEY,
    fetch_requested_products,
    read_dead_letters,
    load_recorded_service,
    save_dead_letters,
)
from siftline.sources.batch_tables import BATCH_COLUMN, BatchTable, KeyedTable
from siftline.sources.csv_files import write_csv
from siftline.sources.sinks import save_parquet
from siftline.sources.tables import PRODUCT_REQUESTS
from siftline.workspace import checkpoint, run_concurrently, scratch_path

PRODUCT = Record(
    Field("id", WHOLE_NUMBER),
    Field("name", TEXT),
    Field("category", TEXT, [TransformRule(normalize_label)]),
    Field("price", NUMBER, [greater_than(0)]),
)


def validate_products(outcomes: DataFrame) -> DataFrame:
    """Return the key, raw ``body``, typed ``record`` and ``errors`` of every fetched product."""
    fetched = outcomes.filter("ok").select(
        KEY, "body", parse_json_strict(col("body")).alias("json")
    )
    return validate_json(fetched, "json", PRODUCT)


@dataclass(frozen=True)
class ProductRun:
    """The result of an ETL run: the saved products and one row of counts covering every key."""

    products: DataFrame
    counts: DataFrame


def run_product_etl(
    keys: DataFrame,
    output_dir: str,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> ProductRun:
    """Fetch each distinct ``product_id`` once and overwrite the job's four outputs.

    The outputs are ``products`` (Parquet), ``products_csv``, ``quarantine`` and ``dead_letters``.
    """
    outcomes = fetch_keys(keys, KEY, service, policy)
    validated = checkpoint(validate_products(outcomes))
    valid_df = get_valid_records(validated, KEY)
    rejected_df = get_rejected_records(validated, KEY, "body")
    saved_products, quarantine, *_ = run_concurrently(
        keys.sparkSession,
        [
            partial(save_parquet, valid_df, f"{output_dir}/products"),
            partial(save_parquet, rejected_df, f"{output_dir}/quarantine"),
            partial(write_csv, valid_df, f"{output_dir}/products_csv"),
            partial(save_dead_letters, outcomes, output_dir),
        ],
    )
    counts = outcomes.agg(
        count("*").alias("requested"),
        count_if(~col("ok")).alias("fetch_failed"),
        count_if("ok").alias("total"),
    ).withColumns(
        {
            "valid": validated.agg(count_if(is_valid())).scalar(),
            "invalid": quarantine.agg(count("*")).scalar(),
            "rows_saved": saved_products.agg(count("*")).scalar(),
        }
    )
    return ProductRun(saved_products, counts)


class ProductStore:
    """Storage for a resumable product job that runs in numbered batches.

    A batch's fetch outcomes are persisted first. The other tables are derived from them, so an
    interrupted job publishes the same results on restart without calling the service again.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        key_schema = f"{KEY} bigint"
        self.spark = spark
        self._journals = f"{output_dir}/calls"
        self.outcomes = BatchTable(
            spark,
            f"{output_dir}/outcomes",
            f"{key_schema}, {PRIOR_CALLS} int, {OUTCOME_SCHEMA}",
        )
        self.products = KeyedTable(
            spark,
            f"{output_dir}/products",
            f"{key_schema}, {PRODUCT.table_schema}",
            [KEY],
        )
        self.quarantine = BatchTable(
            spark,
            f"{output_dir}/quarantine",
            f"{key_schema}, body string, errors {ERRORS_TYPE}",
        )

    def fetch(
        self, batch_id: int, requests: DataFrame, service: Service, policy: FetchPolicy
    ) -> None:
        """Call the service and store the outcomes, unless they already exist for this batch."""
        if batch_id not in self.outcomes.batches():
            journal_dir = f"{self._journals}/{batch_id}"
            self.outcomes.write(
                batch_id, call_service(requests, KEY, service, policy, journal_dir)
            )

    def publish(self, batch_id: int) -> DataFrame:
        """Upsert a batch's valid records, quarantine invalid ones, and return all its outcomes."""
        outcomes = self.outcomes.read([batch_id])
        validated = validate_products(outcomes)
        run_concurrently(
            self.spark,
            [
                partial(
                    self.products.upsert, batch_id, get_valid_records(validated, KEY)
                ),
                partial(
                    self.quarantine.write,
                    batch_id,
                    get_rejected_records(validated, KEY, "body"),
                ),
            ],
        )
        return outcomes


def run_dead_letter_replay(
    keys: DataFrame,
    output_dir: str,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch all keys, then replay the dead letters until none remain or a replay recovers none.

    Returns each key's ``outcome`` (``saved``, ``rejected`` or ``dead``), its number of ``rounds``
    and ``calls``, and its saved ``price``. An interrupted job resumes from its last stored batch.
    Keys not seen by an earlier run in the same directory are then fetched in separate batches.
    """
    spark = keys.sparkSession
    store = ProductStore(spark, output_dir)
    batch_id = max(store.outcomes.batches(), default=0)
    while True:
        pending = _publish_pass(store, batch_id, output_dir) if batch_id else None
        if pending is None:
            pending = build_initial_requests(
                keys.select(KEY).subtract(store.outcomes.read().select(KEY)), KEY
            )
            if batch_id and pending.isEmpty():
                return _summarize_key_outcomes(
                    store, read_dead_letters(spark, output_dir)
                )
        batch_id += 1
        store.fetch(batch_id, pending, service, policy)


def _publish_pass(
    store: ProductStore, batch_id: int, output_dir: str
) -> DataFrame | None:
    """Publish a stored batch and return its dead-letter retry requests, or None to end replay."""
    outcomes = store.publish(batch_id)
    history = store.outcomes.read()
    latest_batches = history.groupBy(KEY).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    save_dead_letters(history.join(latest_batches, [KEY, BATCH_COLUMN]), output_dir)
    n_succeeded, n_failed, prior_calls = outcomes.agg(
        count_if("ok"), count_if(~col("ok")), F.max(PRIOR_CALLS)
    ).first()
    if not n_failed or (prior_calls and not n_succeeded):
        return None
    retry_requests = read_dead_letters(store.spark, output_dir).select(
        col("id").alias(KEY), (col("attempts") + prior_calls).alias(PRIOR_CALLS)
    )
    return retry_requests.join(outcomes, KEY, "left_semi")


def _summarize_key_outcomes(store: ProductStore, dead_letters: DataFrame) -> DataFrame:
    null_price = lit(None)
    final_outcomes = (
        store.products.current()
        .select(KEY, lit("saved").alias("outcome"), "price")
        .union(store.quarantine.read().select(KEY, lit("rejected"), null_price))
        .union(dead_letters.select("id", lit("dead"), null_price))
    )
    attempt_counts = (
        store.outcomes.read()
        .groupBy(KEY)
        .agg(
            count("*").cast("int").alias("rounds"),
            F.sum("attempts").cast("int").alias("calls"),
        )
    )
    return final_outcomes.join(attempt_counts, KEY).select(
        KEY, "outcome", "rounds", "calls", "price"
    )


def _run_with_recorded_service(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ProductRun:
    return run_product_etl(
        PRODUCT_REQUESTS.load(spark, data_dir),
        output_dir or scratch_path(spark, "products"),
        load_recorded_service(spark, data_dir),
    )


def product_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the product job and return its counts."""
    return _run_with_recorded_service(spark, data_dir, output_dir).counts


def product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the product job and return the saved ``products`` table."""
    return _run_with_recorded_service(spark, data_dir, output_dir).products


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the fetched products, with the raw record."""
    errors = explode_errors(
        validate_products(fetch_requested_products(spark, data_dir)), KEY, "body"
    )
    return errors.select(KEY, "field", "kind", "message", "body")


def product_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the prices of the valid products per normalised category."""
    products = get_valid_records(
        validate_products(fetch_requested_products(spark, data_dir))
    )
    prices = checkpoint(products.select("category", "price"))
    return describe_groups(prices, "price", ["category"]).select(
        "category",
        "cnt",
        col("mean").alias("avg_price"),
        col("q2").alias("median_price"),
        col("total").alias("total_price"),
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch the requested products and replay the dead letters until no more recover."""
    return run_dead_letter_replay(
        PRODUCT_REQUESTS.load(spark, data_dir),
        output_dir or scratch_path(spark, "products"),
        load_recorded_service(spark, data_dir),
    )

"""Ingest one raw record per product key, as a full load or as daily incremental upserts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from siftline.fetch.calls import FetchRequest, Fetcher, FetchError, FetchPolicy
from siftline.fetch.http_json import decode_json_response
from siftline.fetch.recorded import RecordedService, get_recorded_response
from siftline.fetch.service import (
    PRIOR_CALLS,
    Service,
    call_service,
    enrich,
    get_dead_letters,
    fetch_keys,
)
from siftline.functions.numeric import percent
from siftline.sources.batch_tables import KeyedTable
from siftline.sources.sinks import save_json, save_tables
from siftline.sources.tables import PRODUCT_REPLIES, PRODUCT_REQUESTS
from siftline.workspace import checkpoint, scratch_path, materialize_as_parquet

KEY = "product_id"
DEAD_LETTER_SCHEMA = "id bigint, ok boolean, error string, reason string, attempts int"
COLLECTED_SCHEMA = (
    f"{KEY} bigint, ok boolean, runs int, calls int, last_run_on date, body string"
)

QUICK_RETRY = FetchPolicy(max_attempts=2, backoff_s=0.0)


@dataclass(frozen=True)
class CollectionResult:
    """The stored results of fetching a set of keys."""

    outcomes: DataFrame
    counts: DataFrame
    dead_letters: DataFrame


def run_collection(
    keys: DataFrame,
    output_dir: str,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> CollectionResult:
    """Fetch each distinct ``product_id``; write ``outcomes``, ``counts`` and ``dead_letters``."""
    outcomes = fetch_keys(keys, KEY, service, policy)
    counts = outcomes.agg(
        count("*").alias("total"),
        count_if("ok").alias("succeeded"),
        count_if(~col("ok")).alias("failed"),
    )
    return CollectionResult(
        **save_tables({"outcomes": outcomes, "counts": counts}, output_dir),
        dead_letters=save_dead_letters(outcomes, output_dir),
    )


def save_dead_letters(outcomes: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``dead_letters`` JSON directory with the failed keys and read it back."""
    return save_json(get_dead_letters(outcomes, KEY), f"{output_dir}/dead_letters")


def read_dead_letters(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by ``save_dead_letters``."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).json(f"{output_dir}/dead_letters")


def open_collection_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the target table of the daily runs, which stores one batch per run."""
    return KeyedTable(spark, f"{output_dir}/collected", COLLECTED_SCHEMA, [KEY])


def collect_day(
    keys: DataFrame,
    run_date: date,
    output_dir: str,
    service: Service,
    policy: FetchPolicy,
) -> None:
    """Fetch one day's distinct pending keys and upsert the results.

    Keys that already succeeded or were attempted on or after ``run_date`` are skipped. Rerunning a
    completed day therefore makes no calls, but late-arriving keys are still fetched.
    """
    table = open_collection_table(keys.sparkSession, output_dir)
    prior_counts = (
        zeroifnull("calls").alias(PRIOR_CALLS),
        zeroifnull("runs").alias("runs"),
    )
    pending_keys = _filter_pending_keys(
        keys.withColumn("day", lit(run_date)), table
    ).select(KEY, "day", *prior_counts)
    pending_keys = checkpoint(pending_keys)
    if pending_keys.isEmpty():
        return
    batch_id = max(table.batches(), default=0) + 1
    updates = call_service(
        pending_keys, KEY, service, policy, f"{output_dir}/calls/{batch_id}"
    ).select(
        KEY,
        "ok",
        (col("runs") + 1).alias("runs"),
        (col(PRIOR_CALLS) + col("attempts")).alias("calls"),
        col("day").alias("last_run_on"),
        "body",
    )
    table.upsert(batch_id, updates)


def run_incremental_collection(
    requests: DataFrame,
    output_dir: str,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Run one batch per ``requested_at`` date with pending keys and return the updated table."""
    table = open_collection_table(requests.sparkSession, output_dir)
    requested_keys = requests.select(
        KEY, col("requested_at").cast("date").alias("day")
    ).distinct()
    pending_keys = materialize_as_parquet(
        _filter_pending_keys(requested_keys, table).select(KEY, "day")
    )
    # Safe to collect: one row per calendar day, regardless of request volume.
    for (run_date,) in sorted(pending_keys.select("day").distinct().collect()):
        collect_day(
            pending_keys.filter(col("day") == run_date),
            run_date,
            output_dir,
            service,
            policy,
        )
    return table.current()


def _filter_pending_keys(requested_keys: DataFrame, table: KeyedTable) -> DataFrame:
    is_processed = col("ok") | (col("last_run_on") >= col("day"))
    return requested_keys.join(table.current(requested_keys), KEY, "left").filter(
        ~is_processed.eqNullSafe(True)
    )


async def fetch_recorded_name(call: FetchRequest) -> str:
    """Return the product name from a recorded response, raising a retryable error if missing."""
    product = decode_json_response(*get_recorded_response(call))
    if not isinstance(product, dict) or not isinstance(product.get("name"), str):
        raise FetchError("no_name", "the reply holds no product name")
    return product["name"]


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Return a product service that replays the responses recorded in ``data_dir``."""
    return RecordedService(PRODUCT_REPLIES.load(spark, data_dir))


def fetch_requested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every requested product from the recorded service and return the outcomes."""
    requests = PRODUCT_REQUESTS.load(spark, data_dir)
    return fetch_keys(requests, KEY, load_recorded_service(spark, data_dir))


def keyed_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch every requested product with limits and retries, and return the outcome per key."""
    collection = run_collection(
        PRODUCT_REQUESTS.load(spark, data_dir),
        output_dir or scratch_path(spark, "collection"),
        load_recorded_service(spark, data_dir),
    )
    return collection.outcomes.drop("reason")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys and service calls by outcome and number of attempts."""
    outcomes = fetch_requested_products(spark, data_dir)
    return (
        outcomes.groupBy(coalesce("error", lit("ok")).alias("outcome"), "attempts")
        .agg(count("*").alias("n_keys"), F.sum("attempts").alias("n_calls"))
        .withColumn("pct", percent(col("n_keys"), outcomes.agg(count("*")).scalar()))
    )


def dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keys that exhausted their retries, with their errors, and read them back."""
    output_dir = output_dir or scratch_path(spark, "collection")
    return save_dead_letters(fetch_requested_products(spark, data_dir), output_dir)


def enrich_with_custom_fetcher(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher = fetch_recorded_name,
    policy: FetchPolicy = QUICK_RETRY,
) -> DataFrame:
    """Enrich each request with its product name, using the given fetcher and policy."""
    service = RecordedService(PRODUCT_REPLIES.load(spark, data_dir), fetcher)
    enriched_df = enrich(PRODUCT_REQUESTS.load(spark, data_dir), KEY, service, policy)
    return enriched_df.select(
        KEY, "requested_at", "ok", "attempts", col("body").alias("name")
    )


def incremental_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch the requested products in daily batches, retrying failed keys when requested again."""
    return run_incremental_collection(
        PRODUCT_REQUESTS.load(spark, data_dir),
        output_dir or scratch_path(spark, "collection"),
        load_recorded_service(spark, data_dir),
    )

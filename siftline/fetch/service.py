"""Call a service for every key in a table.

The concurrency limit is cluster-wide: the number of concurrent tasks never exceeds it, and it is
divided among those tasks. Large key sets are fetched in sequential batches (waves) of tasks, which
bounds the number of requests lost when a task fails. Spark repeats those requests when it reruns
the task, which is also why ``spark.speculation`` should stay disabled.
"""

import asyncio
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import siftline
from siftline.fetch.calls import (
    OUTCOME_SCHEMA,
    FetchRequest,
    FetchRunner,
    Fetcher,
    FetchPolicy,
)
from siftline.operators.joins import LookupTable
from siftline.sources.batch_tables import BATCH_COLUMN, BatchTable
from siftline.workspace import scratch_path, get_shuffle_partitions

PRIOR_CALLS = "prior_calls"
CONTEXT = "context"
KEYS_PER_TASK = 20_000

# Ship the small amount of required code with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(siftline)


class Service:
    """A remote service, accessed through a fetcher that is pickled and run on the executors."""

    waits_between_attempts = True

    def __init__(self, fetcher: Fetcher):
        self.fetcher = fetcher

    def prepare(self, requests: DataFrame, key: str, max_attempts: int) -> DataFrame:
        """Add the ``context`` column, which is passed to the fetcher on each attempt for a key."""
        return requests.withColumn(CONTEXT, lit(None).cast("string"))


def call_service(
    requests: DataFrame,
    key: str,
    service: Service,
    policy: FetchPolicy,
    journal_dir: str | None = None,
) -> DataFrame:
    """Add the outcome columns to ``requests``, which has one row per key and its ``prior_calls``.

    Each wave is written once to a journal, which backs the returned DataFrame. A job restarted
    with the same ``journal_dir`` fetches only the keys that are not yet in the journal.
    """
    spark = requests.sparkSession
    schema = f"{requests.schema.toNullable().toDDL()}, {OUTCOME_SCHEMA}"
    journal = BatchTable(spark, journal_dir or scratch_path(spark, "outcomes"), schema)
    completed_batches = journal.batches()
    if completed_batches:
        processed_keys = journal.read(completed_batches).select(
            col(key).alias("_called")
        )
        requests = requests.join(
            processed_keys, col(key).eqNullSafe(col("_called")), "left_anti"
        )

    num_tasks = min(policy.max_concurrent, get_shuffle_partitions(spark))
    num_waves = math.ceil(requests.count() / (num_tasks * KEYS_PER_TASK))
    prepared_requests = service.prepare(requests, key, policy.max_attempts).withColumn(
        "wave", pmod(xxhash64(key), lit(max(num_waves, 1)))
    )
    if num_waves > 1:
        staging_path = scratch_path(spark, "requests")
        prepared_requests.repartition(
            "wave", F.hash(key) % num_tasks
        ).write.partitionBy("wave").parquet(staging_path)
        prepared_requests = spark.read.schema(prepared_requests.schema).parquet(
            staging_path
        )
    for wave in range(num_waves):
        wave_requests = prepared_requests.where(col("wave") == wave).drop("wave")
        journal.write(
            len(completed_batches) + wave,
            _fetch_batch(wave_requests, key, service, policy, num_tasks),
        )
    return journal.read().drop(BATCH_COLUMN)


def _fetch_batch(
    requests: DataFrame, key: str, service: Service, policy: FetchPolicy, num_tasks: int
) -> DataFrame:
    fetcher = service.fetcher
    use_backoff = service.waits_between_attempts
    outcome_fields = StructType.fromDDL(OUTCOME_SCHEMA)
    arrow_fields = to_arrow_schema(outcome_fields)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        concurrency = len(
            range(
                TaskContext.get().partitionId() % num_tasks,
                policy.max_concurrent,
                num_tasks,
            )
        )
        with asyncio.Runner() as async_runner, ThreadPoolExecutor(
            concurrency
        ) as thread_pool:
            fetch_runner = FetchRunner(
                fetcher, policy, concurrency, thread_pool, use_backoff
            )
            for batch in filter(len, batches):
                initial_requests = (
                    FetchRequest(
                        row[key], row[PRIOR_CALLS] + 1, policy.timeout_s, row[CONTEXT]
                    )
                    for row in batch.to_pylist()
                )
                outcomes = async_runner.run(fetch_runner.settle_all(initial_requests))
                output_batch = batch.drop_columns(CONTEXT)
                for field, values in zip(arrow_fields, zip(*outcomes)):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    schema = StructType([*requests.drop(CONTEXT).schema, *outcome_fields])
    return requests.repartition(num_tasks, key).mapInArrow(fetch_partition, schema)


def build_initial_requests(df: DataFrame, key: str) -> DataFrame:
    """Return one request per distinct key, with ``prior_calls`` set to 0."""
    return df.select(key).distinct().withColumn(PRIOR_CALLS, lit(0))


def fetch_keys(
    df: DataFrame, key: str, service: Service, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch each distinct key and return the materialized outcomes, which are safe to reread.

    The columns are the key, ``ok``, ``attempts``, ``body``, ``error``, ``reason`` and
    ``backoff_s``. A key that fails every attempt still produces a row.
    """
    return call_service(build_initial_requests(df, key), key, service, policy).drop(
        PRIOR_CALLS
    )


def enrich(
    df: DataFrame, key: str, service: Service, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Join each row to the fetch outcome for its key, fetching duplicate keys only once."""
    return LookupTable(fetch_keys(df, key, service, policy), [key]).attach(df)


def get_dead_letters(outcomes: DataFrame, key: str) -> DataFrame:
    """Return the failures as dead letters: ``id``, ``ok``, ``error``, ``reason``, ``attempts``."""
    failures = outcomes.where(~col("ok"))
    return failures.select(col(key).alias("id"), "ok", "error", "reason", "attempts")

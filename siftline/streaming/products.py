"""Fetch, validate and store products from a stream of product keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.fetch.calls import FetchPolicy
from siftline.fetch.service import Service, get_dead_letters, build_initial_requests
from siftline.plans.collection import DEAD_LETTER_SCHEMA, KEY
from siftline.plans.products import ProductStore
from siftline.sources.batch_tables import BatchTable, KeyedTable
from siftline.streaming.arrivals import Arrivals
from siftline.workspace import checkpoint


def dead_letter_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the JSON dead-letter table of keys that the stream failed to fetch."""
    return BatchTable(spark, f"{output_dir}/dead_letters", DEAD_LETTER_SCHEMA, "json")


def fetch_product_stream(
    spark: SparkSession,
    requests: Arrivals,
    output_dir: str,
    service: Service,
    policy: FetchPolicy = FetchPolicy(),
) -> StreamingQuery:
    """Fetch each new key and write the result to a ``ProductStore`` or the dead-letter table.

    Later requests for a key are ignored, even if its fetch failed. They are deduplicated by an
    anti join with ``seen_keys``, a periodically compacted key-only table; ``dropDuplicates`` on the
    stream would send all requests for a hot key to one task.
    """
    store = ProductStore(spark, output_dir)
    dead_letters = dead_letter_table(spark, output_dir)
    seen_keys = KeyedTable(spark, f"{output_dir}/seen_keys", f"{KEY} bigint", [KEY])

    def fetch_new_keys(batch_id: int, batch_df: DataFrame) -> None:
        requested = checkpoint(build_initial_requests(batch_df, KEY))
        unseen = requested.join(
            seen_keys.current(requested, before=batch_id), KEY, "left_anti"
        )
        store.fetch(batch_id, unseen, service, policy)
        outcomes = store.publish(batch_id)
        dead_letters.write(batch_id, get_dead_letters(outcomes, KEY))
        seen_keys.upsert(batch_id, outcomes.select(KEY))

    return requests.each_batch(spark, f"{KEY} bigint", output_dir, fetch_new_keys)

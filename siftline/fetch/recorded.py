"""Run fetch jobs against a table of recorded responses instead of the network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, sequence, struct

from siftline.fetch.calls import FetchRequest, Fetcher
from siftline.fetch.http_json import decode_json_response
from siftline.fetch.service import CONTEXT, PRIOR_CALLS, Service


def get_recorded_response(call: FetchRequest) -> tuple[int | None, str | None]:
    """Return a request's recorded status and body, or raise if its latency exceeds the timeout."""
    for response in call.context:
        if response["call_no"] == call.number:
            if response["latency_ms"] > call.timeout_s * 1000:
                raise TimeoutError
            return response["http_status"], response["body"]
    return None, None


async def fetch_recorded_json(call: FetchRequest) -> str:
    """Return the recorded body, applying the same validation as an HTTP fetch."""
    status, body = get_recorded_response(call)
    decode_json_response(status, body)
    return body


class RecordedService(Service):
    """Replays responses from ``replies``, matching each request on key and ``call_no``.

    ``replies`` also has ``latency_ms``, ``http_status`` and ``body``. It may be as large as the
    key table: each key is joined only to the responses within its attempt range. Latency and
    backoff are simulated without sleeping.
    """

    waits_between_attempts = False

    def __init__(self, replies: DataFrame, fetcher: Fetcher = fetch_recorded_json):
        super().__init__(fetcher)
        self.replies = replies

    def prepare(self, requests: DataFrame, key: str, max_attempts: int) -> DataFrame:
        response = struct("call_no", "latency_ms", "http_status", "body").alias(
            "_reply"
        )
        responses = self.replies.select(
            col(key).alias("_key"), "call_no", response
        ).hint("merge")
        first_call_no = col(PRIOR_CALLS) + 1
        last_call_no = col(PRIOR_CALLS) + max_attempts
        join_condition = (col(key) == col("_key")) & (col("_call_no") == col("call_no"))
        # Implied by the join, but enables predicate pushdown when all keys share the same range.
        in_range = col("call_no").between(first_call_no, last_call_no)
        return (
            requests.withColumn(
                "_call_no", explode(sequence(first_call_no, last_call_no))
            )
            .join(responses, join_condition & in_range, "left")
            .groupBy(*requests.columns)
            .agg(collect_list("_reply").alias(CONTEXT))
        )

"""Tests for the collection and product jobs, using a fake service that logs its calls."""

from collections import Counter
from datetime import datetime

import pytest

from siftline.fetch.calls import FetchPolicy
from siftline.fetch.service import Service
from siftline.plans import collection, products
from siftline.sources.batch_tables import KeyedTable
from siftline.sources.csv_files import read_typed_csv
from siftline.sources.tables import PRODUCT_REQUESTS
from tests.helpers import InjectedFailure, fail_on_nth_call, collect_tuples

NO_BACKOFF_POLICY = FetchPolicy(backoff_s=0)


class FakeProductService:
    """Fake service with per-key failure counts and negative prices for keys in ``overdrawn``."""

    def __init__(self, log_dir, failures_by_key, overdrawn=()):
        log_path = self.log = log_dir / "calls"
        log_path.touch()

        async def fetch_product(call):
            with log_path.open("a") as log_file:
                print(call.key, file=log_file)
            if call.number <= failures_by_key.get(call.key, 0):
                raise ConnectionError(f"call {call.number} failed")
            price = -1 if call.key in overdrawn else 10.5
            return {
                "id": call.key,
                "name": ' A, "a" ',
                "category": " BOOK ",
                "price": price,
            }

        self.service = Service(fetch_product)

    def calls(self):
        return Counter(map(int, self.log.read_text().split()))


def keys(spark, count):
    return spark.range(1, count + 1).toDF("product_id")


def test_collection_counts_outcomes_and_overwrites_dead_letters(spark, tmp_path, out):
    fake_api = FakeProductService(
        tmp_path, {17: 99, 43: 99, 13: 1, 26: 1, 39: 1, 52: 1}
    )
    result = collection.run_collection(
        keys(spark, 60), out, fake_api.service, NO_BACKOFF_POLICY
    )
    assert collect_tuples(result.counts) == [(60, 58, 2)]
    assert collect_tuples(collection.read_dead_letters(spark, out)) == [
        (key, False, "ConnectionError", "call 3 failed", 3) for key in (17, 43)
    ]
    assert fake_api.calls().total() == 68

    collection.run_collection(keys(spark, 5), out, fake_api.service, NO_BACKOFF_POLICY)
    assert collect_tuples(collection.read_dead_letters(spark, out)) == []


def test_product_etl_accounts_for_every_key_with_one_fetch_per_run(
    spark, tmp_path, out
):
    fake_api = FakeProductService(tmp_path, {4: 99}, overdrawn=[2])
    for _ in range(2):
        result = products.run_product_etl(
            keys(spark, 4), out, fake_api.service, NO_BACKOFF_POLICY
        )

    assert collect_tuples(result.counts) == [(4, 1, 3, 2, 1, 2)]
    expected = [(key, key, ' A, "a" ', "book", 10.5) for key in (1, 3)]
    schema = f"product_id bigint, {products.PRODUCT.table_schema}"
    assert collect_tuples(result.products) == expected
    assert (
        collect_tuples(read_typed_csv(spark, f"{out}/products_csv", schema)) == expected
    )
    (rejected,) = spark.read.parquet(f"{out}/quarantine").collect()
    assert '"price": -1' in rejected.body
    assert [(error.field, error.kind) for error in rejected.errors] == [
        ("price", "range")
    ]
    assert [row.id for row in collection.read_dead_letters(spark, out).collect()] == [4]
    assert fake_api.calls() == {1: 2, 2: 2, 3: 2, 4: 6}


def test_incremental_collection_resumes_and_skips_completed_days(spark, tmp_path, out):
    fake_api = FakeProductService(tmp_path, {2: 4, 3: 99})
    requests = [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (2, 3), (4, 3)]
    requests_df = spark.createDataFrame(
        [(key, datetime(2026, 5, day, 23, 59)) for key, day in requests],
        PRODUCT_REQUESTS.schema,
    )
    with fail_on_nth_call(KeyedTable, "upsert", 2), pytest.raises(InjectedFailure):
        collection.run_incremental_collection(
            requests_df, out, fake_api.service, NO_BACKOFF_POLICY
        )
    # Day 2 has been fetched but not yet upserted. Resuming must not repeat its calls.
    assert fake_api.calls() == {1: 1, 2: 5, 3: 3}

    for _ in range(2):
        result_df = collection.run_incremental_collection(
            requests_df, out, fake_api.service, NO_BACKOFF_POLICY
        )
        assert [(*row[:4], row[4].day) for row in collect_tuples(result_df)] == [
            (1, True, 1, 1, 1),
            (2, True, 2, 5, 2),
            (3, False, 1, 3, 1),
            (4, True, 1, 1, 3),
        ]
        assert fake_api.calls() == {1: 1, 2: 5, 3: 3, 4: 1}


def test_replay_resumes_without_dropping_duplicating_or_refetching_keys(
    spark, tmp_path, out
):
    fake_api = FakeProductService(tmp_path, {2: 3, 3: 4, 4: 9}, overdrawn=[3])
    with fail_on_nth_call(products, "save_dead_letters", 2), pytest.raises(
        InjectedFailure
    ):
        products.run_dead_letter_replay(
            keys(spark, 4), out, fake_api.service, NO_BACKOFF_POLICY
        )

    for _ in range(2):
        outcomes_df = products.run_dead_letter_replay(
            keys(spark, 4), out, fake_api.service, NO_BACKOFF_POLICY
        )
        assert collect_tuples(outcomes_df) == [
            (1, "saved", 1, 1, 10.5),
            (2, "saved", 2, 4, 10.5),
            (3, "rejected", 2, 5, None),
            (4, "dead", 3, 9, None),
        ]
        assert fake_api.calls() == {1: 1, 2: 4, 3: 5, 4: 9}
    assert [row.id for row in collection.read_dead_letters(spark, out).collect()] == [4]

    for _ in range(2):
        actual = collect_tuples(
            products.run_dead_letter_replay(
                keys(spark, 5), out, fake_api.service, NO_BACKOFF_POLICY
            )
        )
        assert actual[3:] == [(4, "dead", 3, 9, None), (5, "saved", 1, 1, 10.5)]
        assert fake_api.calls() == {1: 1, 2: 4, 3: 5, 4: 9, 5: 1}


def test_late_arriving_requests_are_fetched_once_without_blocking_others(
    spark, tmp_path, out
):
    fake_api = FakeProductService(tmp_path, {})
    all_requests = [(1, 2), (2, 2), (3, 1), (4, 3)]
    for requests in (all_requests[:1], all_requests, all_requests):
        rows = [(key, datetime(2026, 5, day)) for key, day in requests]
        requests_df = spark.createDataFrame(rows, PRODUCT_REQUESTS.schema)
        result_df = collection.run_incremental_collection(
            requests_df, out, fake_api.service, NO_BACKOFF_POLICY
        )
        assert [(row[0], row[4].day) for row in collect_tuples(result_df)] == requests
    assert fake_api.calls() == {1: 1, 2: 1, 3: 1, 4: 1}

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from siftline.llm import corpus
from siftline.operators import joins
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.mark.parametrize(
    ("broadcast_bytes", "bitmaps", "sieved"),
    [(2**20, 1, False), (0, 1, True), (0, 0, False)],
)
def test_annotations_match_across_join_strategies(
    spark, monkeypatch, broadcast_bytes, bitmaps, sieved
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(corpus, "MAX_SIEVE_BITMAPS", bitmaps)
    rows = [
        *make_edge_case_rows(),
        *((n, "x" * (n % 7)) for n in range(100, 4000)),
        *[(50, "ok")] * 2000,
    ]
    df = documents(spark, rows)
    length = F.length(coalesce("text", lit("")))
    annotations_df = df.filter(length % 2 == 0).select(
        *corpus.document_key(), length.alias("even")
    )
    joined_df = corpus.join_annotations(df, annotations_df.distinct())
    assert ("bit_get" in get_physical_plan(joined_df)) == sieved
    assert joined_df.select("document.*").columns == df.columns
    expected = [
        (n, text, None if len(text or "") % 2 else len(text or "")) for n, text in rows
    ]
    assert_same_rows(
        joined_df.select("doc_id", "document.text", "even").collect(), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = (
        spark.range(100_000).select("id", col("id") % 999).toDF(*corpus.DOCUMENT_KEY)
    )
    is_match = col("doc_id") % 20 == 0
    candidates_df, _ = corpus._split_by_bloom_filter(
        keys_df, joins.LookupTable(keys_df.filter(is_match), corpus.DOCUMENT_KEY)
    )
    true_positives, false_positives = candidates_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 5000 and false_positives < 2000

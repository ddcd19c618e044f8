import random
from hashlib import sha256

import pytest

from siftline.llm import queries
from siftline.llm.substring_dedup import PERFECT_COVERS, remove_repeated_passages
from siftline.operators import joins
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    generate_words,
    make_edge_case_rows,
    tokenize_words,
)


def reference_substring_dedup(rows, window=50):
    """Deduplicate by brute force, yielding (id, word count, removed count, kept words) per row."""

    def get_ngrams(text):
        words = tokenize_words(text)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        words, removed = tokenize_words(text), set()
        for start, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + window))
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_dedup_matches_reference(spark, rows, window=50):
    deduped_rows = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokenize_words(row.kept_text))
        for row in deduped_rows
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, window))
    assert all(
        row.kept_text == row.document.text for row in deduped_rows if not row.n_removed
    )
    return deduped_rows


@pytest.mark.parametrize("period", PERFECT_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = PERFECT_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_sample_dedup_matches_brute_force(spark, sample_dir, sample_texts):
    reference_rows = list(reference_substring_dedup(sample_texts))
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()).hexdigest())
        for row in reference_rows
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in reference_rows)
    assert_same_rows(
        queries.repeated_passage_removal(spark, sample_dir).collect(), expected
    )


def test_removes_window_length_passage_at_every_offset(spark):
    rows = []
    for first_offset in range(31):
        passage = generate_words(50, first_offset)
        for offset in [first_offset, *range(31)]:
            rows.append(
                (len(rows), " ".join(generate_words(offset, f"{len(rows)}") + passage))
            )
        rows.append((len(rows), " ".join(["other", *passage[1:], "words"])))
    deduped_rows = assert_dedup_matches_reference(spark, rows)
    assert sum(row.n_removed for row in deduped_rows) == 31 * 31 * 50


@pytest.mark.parametrize("window", [1, 5, 12])
def test_removes_overlapping_duplicates_across_arrow_batches(spark, set_conf, window):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(window)
    texts = [
        generate_text(rng.randrange(70), n, 200 if window == 1 else 2)
        for n in range(80)
    ]
    assert_dedup_matches_reference(spark, list(enumerate(texts)), window)


def test_handles_edge_cases_and_skew_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    hot_text = generate_text(60, "hot")
    single_doc_text = generate_text(60, "own")
    rows = [
        *make_edge_case_rows(),
        *((100 + n, f"{generate_text(n % 40, n)} {hot_text}") for n in range(300)),
    ]
    rows += [
        rows[-1],
        (None, hot_text),
        (100, f"{hot_text} again"),
        (500, f"{single_doc_text} {single_doc_text}"),
        (501, rows[9][1]),
    ]
    assert_dedup_matches_reference(spark, [*rows, (502, "x " * 5000), (503, "x " * 50)])


def test_preserves_whitespace_and_input_columns(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\ny a\tb  c z \r\na b c\n")])
    deduped_rows = (
        remove_repeated_passages(docs_df, window_words=3).orderBy("doc_id").collect()
    )
    assert [row.document for row in deduped_rows] == docs_df.orderBy("doc_id").collect()
    assert (deduped_rows[1].kept_text, deduped_rows[1].spans) == (
        " x\n\ny z ",
        [(2, 5), (6, 9)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_dedup_matches_reference(spark, rows)

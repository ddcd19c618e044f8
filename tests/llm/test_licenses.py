import re

import numpy as np
import pytest

from siftline.llm import queries
from siftline.llm.license_templates import TEMPLATES, LicenseTemplate
from siftline.llm.licenses import compute_idf, scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpora import ASCII_LOWER, documents, generate_text, make_edge_case_rows

BASE_LABELS = dict(zip(queries.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc")))


def reference_license_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_LABELS.items()]
    labels_by_offset = {
        offset: label
        for phrase, label in phrases
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    }
    offset_bounds = min(labels_by_offset, default=None), max(
        labels_by_offset, default=None
    )
    return (
        doc_id,
        len(words),
        len(labels_by_offset),
        *offset_bounds,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


def assert_report_matches_reference(spark, data_dir, rows):
    report = queries.license_report(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] for row in report], [reference_license_report(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    return report


def matches(spark, texts, *scan_args):
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts), 1).orderBy("doc_id"), *scan_args
    )
    return [row.matches for row in scanned_df.collect()]


def test_sample_matches_naive_search(spark, sample_dir, sample_texts):
    labels = {
        row.labels
        for row in assert_report_matches_reference(spark, sample_dir, sample_texts)
    }
    assert labels >= {"", "mit", "apache-2", "cc-by-nc", "gpl-3", "all-rights-reserved"}


@pytest.mark.parametrize("filled", [True, False])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, filled):
    texts = [
        "CC_BY-NC cc cc by nc\x00UNDER\nthe  (MIT) license",
        "cc by ncé, éunder the mit license, cc by nc, apache license version 20",
        f"{generate_text(400_000, 0)} Apache License, Version 2",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)] if filled else []
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_report_matches_reference(spark, str(tmp_path), rows)


def test_phrases_do_not_match_across_documents(spark):
    assert matches(spark, ["under the", "mit license cc", None, "by nc"]) == [[]] * 4


def test_each_template_matches_its_own_notice(spark):
    actual = matches(
        spark, [f"two words {template.notice} end" for template in TEMPLATES]
    )
    for template, hits in zip(TEMPLATES, actual):
        assert {(hit.label, hit.start, hit.score) for hit in hits} == {
            (template.label, 2, 1.0)
        }


def test_requires_key_phrases_and_weights_words_by_idf(spark):
    # This license is fictional.
    templates = [
        LicenseTemplate("tea", "the {Teapot Licence} lets everyone pour {tea}")
    ]
    texts = [
        "a teapot licence lets everyone pour tea",
        "the teapot licence lets nobody pour tea",
        "teapot licence lets everyone pour tea",
        "the teapot licence lets everyone pour coffee",
        "a teapot licence has only cold tea",
        *["the end"] * 30,
    ]
    (missing_common,), (missing_rare,), (truncated,), *others = matches(
        spark, texts, templates
    )
    assert 0.7 < missing_rare.score < missing_common.score < 1
    assert (truncated.start, truncated.stop, truncated.score) == (
        0,
        6,
        missing_common.score,
    )
    assert not any(others)


def test_idf_counts_each_document_once(spark):
    df = documents(spark, enumerate(["a A b", "a", None]))
    idf = compute_idf(df, [b"a", b"b", b"c"])
    assert idf == pytest.approx(1 + np.log([4 / 3, 4 / 2, 4]))


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "no braces")])

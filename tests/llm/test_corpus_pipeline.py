"""End-to-end pipeline tests on a synthetic corpus with known toxic, duplicate and edge-case rows."""

import pyarrow as pa

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_test_df, generate_text
from tests.llm.test_packing import (
    assert_valid_packing,
    pieces_to_tuples,
    reference_pieces,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_texts

TEXT_COLUMNS = dict.fromkeys(("text", "lang", "source"), pa.string())
SCHEMA = pa.schema({"doc_id": pa.int64(), **TEXT_COLUMNS, "n_chars": pa.int64()})


def table(spark, texts):
    return create_test_df(
        spark, [(n, text, "en", None, text and len(text)) for n, text in texts], SCHEMA
    )


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    examples = list(enumerate(generate_labelled_texts(500, "pipeline"), 100))
    long_text = generate_text(30_000, "long", 3000)
    passage = generate_text(55, "passage", 3000)
    prefix = generate_text(200, "before", 3000)
    suffix = generate_text(200, "after", 3000)
    toxic = [(n, text) for n, (text, label) in examples if label]
    clean = [(n, text) for n, (text, label) in examples if not label]
    clean += [(1, f"{long_text} {passage}"), (2, None), (None, "no id")]
    duplicates = [
        (3, f"{long_text} {passage}"),
        (4, f"{long_text} {passage} more"),
        (2, None),
    ]
    with_passage = (5, f"{prefix}\n{passage} {suffix}")
    without_passage = (5, f"{prefix}\n{suffix}")
    labels_df = create_test_df(
        spark, [(n, label) for n, (_, label) in examples], LABEL_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = table(spark, [*clean, *toxic, *duplicates, with_passage])
    expected_by_stage = [
        [*clean, *duplicates, with_passage],
        [*clean, with_passage],
        [*clean, without_passage],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), texts in zip(filters, expected_by_stage, strict=True):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected_df = table(spark, texts)
        assert docs_df.dtypes == expected_df.dtypes
        assert_same_rows(docs_df.collect(), expected_df.collect())
    pieces = pack(spark, docs_df, str(tmp_path)).collect()
    assert_same_rows(pieces_to_tuples(pieces), reference_pieces(expected_by_stage[-1]))
    assert_valid_packing(pieces)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_test_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

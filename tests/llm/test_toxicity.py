import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from siftline.llm import queries, text_cnn, toxicity
from siftline.llm.corpus import LABELS
from siftline.llm.text_cnn import NetworkSettings
from siftline.llm.toxicity import ToxicitySettings
from tests.helpers import assert_same_rows, read_raw_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_test_df,
    generate_text,
    generate_words,
    make_edge_case_rows,
)

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Made-up words used as placeholders for insults in the tests.
TOXIC_WORDS = ["grokle", "snarfwit", "blorp"]


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        words = generate_words(rng.randint(5, 150), f"{seed} {i}", 3000)
        for _ in range(2 * (i % 5 == 0)):
            words.insert(rng.randint(0, len(words)), rng.choice(TOXIC_WORDS))
        yield " ".join(words), int(i % 5 == 0)


def train_model(examples, **settings):
    texts, labels = zip(*examples)
    return text_cnn.train(
        pa.array(texts), np.array(labels), NetworkSettings(**settings)
    )


def compute_held_out_tpr_fpr(spark, data_dir):
    """Return the true positive rate and false positive rate on the held-out documents."""
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        row
        for row in read_raw_rows(data_dir, LABELS)
        if rows_by_id[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], rows_by_id[row["doc_id"]].predicted) for row in labels]
    ).T
    return y_pred[y_true == 1].mean(), y_pred[y_true == 0].mean()


@pytest.fixture(scope="module")
def sample_rates(spark, sample_dir):
    return compute_held_out_tpr_fpr(spark, sample_dir)


def test_small_training_set_meets_tpr_target(sample_rates):
    assert sample_rates[0] >= 0.7


@pytest.mark.xfail(
    raises=AssertionError,
    reason="2 of 95 clean texts hold words with a toxic stem, which so few labels cannot excuse",
)
def test_small_training_set_meets_fpr_target(sample_rates):
    assert sample_rates[1] <= 0.02


def test_larger_training_set_meets_tpr_and_fpr_targets(spark, sample_dir):
    tpr, fpr = compute_held_out_tpr_fpr(spark, str(Path(sample_dir).with_name("sf0.1")))
    assert tpr >= 0.85 and fpr <= 0.02


def test_scores_full_text_independently_of_batch():
    model = train_model(generate_labelled_texts(400, "train"))
    long_text = generate_text(60_000, 1, 3000)
    texts = [
        "Blorp!",
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} grokles",
        "",
        f"snarfwit {long_text}",
    ]
    batch_scores = model.scores(pa.array(texts)).to_numpy()
    individual_scores = [
        model.scores(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-5)
    assert batch_scores[-3] > batch_scores[-4]
    assert min(batch_scores[[0, -1]]) > 0.7 > max(batch_scores[1:-3])


def test_top2_max_pool_keeps_largest_activations_including_ties():
    activations = np.random.default_rng(0).integers(0, 4, (5, 30)).astype(np.float32)
    offsets = np.array([0, 2, 9, 12])
    expected = [
        np.sort(segment)[:, :-3:-1].T
        for segment in np.split(activations, offsets[1:], axis=1)
    ]
    assert np.array_equal(text_cnn._top2_max_pool(activations, offsets), expected)


def test_wider_filters_learn_word_order():
    def generate_examples(seed):
        for i in range(300):
            phrase = "red herring" if i % 2 else "herring red"
            contexts = (generate_text(6, f"{seed} {i} {side}", 30) for side in "ab")
            yield f" {phrase} ".join(contexts), i % 2

    texts, labels = zip(*generate_examples("test"))
    scores = (
        train_model(generate_examples("train"), table_rows=4096)
        .scores(pa.array(texts))
        .to_numpy()
    )
    assert np.mean((scores >= 0.5) == labels) > 0.95


def test_drops_toxic_rows_and_preserves_clean_and_edge_case_rows(spark):
    examples = list(enumerate(generate_labelled_texts(400, "rows"), 100))
    rows = [(n, text, ["en", None][n % 2]) for n, (text, _) in examples]
    clean_rows = [row for row, (_, (_, toxic)) in zip(rows, examples) if not toxic]
    edge_case_rows = [(doc_id, text, "xx") for doc_id, text in make_edge_case_rows()]
    toxic_rows = [(None, "grokle blorp", "en"), (4, "blorp snarfwit", None), rows[0]]
    labels = [(n, toxic) for n, (_, toxic) in examples]
    labels += [labels[0], (None, 1), (3, None), (5, 0), (5, 1), (9999, 1)]
    filtered_df = toxicity.drop_toxic(
        create_test_df(spark, rows + edge_case_rows + toxic_rows, DOCUMENT_SCHEMA),
        create_test_df(spark, labels, LABEL_SCHEMA),
    )
    assert_same_rows(
        filtered_df.collect(),
        create_test_df(spark, clean_rows + edge_case_rows, DOCUMENT_SCHEMA).collect(),
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_rejects_no_rows_when_labels_are_empty(spark, rows):
    screened_df = toxicity.screen_toxicity(
        create_test_df(spark, rows, DOCUMENT_SCHEMA),
        create_test_df(spark, [], LABEL_SCHEMA),
    )
    assert collect_tuples(screened_df.select("score", "rejected")) == [
        (0.5, False)
    ] * len(rows)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, _: (texts.to_pylist(), [*labels])
    )
    rows = [(n, f"{n:0{100 if n % 2 else 10}}", "en") for n in range(300)]
    labels_df = create_test_df(spark, [(n, n % 2) for n in range(900)], LABEL_SCHEMA)
    settings = ToxicitySettings(max_rows_per_class=20, max_bytes_per_class=750)
    input_dfs = create_test_df(spark, rows, DOCUMENT_SCHEMA, 1), create_test_df(
        spark, rows[::-1] * 2, DOCUMENT_SCHEMA, 5
    )
    first_sample, second_sample = (
        toxicity.fit_classifier(df, labels_df, settings) for df in input_dfs
    )
    assert first_sample == second_sample
    assert sorted(first_sample[1]) == [0] * 20 + [1] * 7


def test_calibrates_threshold_per_language(spark):
    scores = {"shy": (0.105, 0.305), "bold": (0.855, 1.0), None: (0.0, 0.99)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 10
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic int")
    thresholds = dict(toxicity.calibrate_thresholds(scored_df).collect())
    assert thresholds == {"shy": 0.3, "bold": 0.86, None: 0.7}


def test_calibration_uses_all_labels_not_used_for_training(spark, monkeypatch):
    train_texts = []
    calibration_ids = []
    original_calibrate = toxicity.calibrate_thresholds

    def calibrate_spy(scored_df, settings):
        calibration_ids.extend(
            row.doc_id for row in scored_df.collect() if row.score is not None
        )
        return original_calibrate(scored_df, settings)

    # Each text equals its doc_id. Odd ids are toxic and score 0.305; even ids score 0.105.
    monkeypatch.setattr(
        toxicity, "train", lambda texts, *_: train_texts.extend(texts.to_pylist())
    )
    monkeypatch.setattr(
        toxicity, "toxicity_score", lambda text, _: text.cast("int") % 2 * 0.2 + 0.105
    )
    monkeypatch.setattr(toxicity, "calibrate_thresholds", calibrate_spy)
    docs_df = create_test_df(
        spark,
        [(n, str(n), "rare" if n < 40 else "en") for n in range(400)],
        DOCUMENT_SCHEMA,
    )
    labels_df = create_test_df(spark, [(n, n % 2) for n in range(400)], LABEL_SCHEMA)
    settings = ToxicitySettings(max_rows_per_class=20, max_bytes_per_class=40)
    screened_df = toxicity.screen_toxicity(docs_df, labels_df, settings)
    assert dict(screened_df.select("lang", "threshold").collect()) == {
        "en": 0.3,
        "rare": 0.3,
    }
    assert sorted([*map(int, train_texts), *calibration_ids]) == list(range(400))


def test_calibration_corrects_for_uneven_class_sampling(spark):
    clean_rows = [(0.105, 0)] * 80 + [(0.405, 0)] * 20
    toxic_rows = [(0.405, 1), (0.905, 1)] * 5
    rows = [("whole", *row) for row in clean_rows + toxic_rows * 10]
    rows += [("thinned", *row) for row in clean_rows + toxic_rows + [(None, 1)] * 90]
    rows += [
        ("used up", *row) for row in clean_rows + toxic_rows[1:] + [(None, 1)] * 91
    ]
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic int")
    assert dict(toxicity.calibrate_thresholds(scored_df).collect()) == {
        "whole": 0.4,
        "thinned": 0.4,
    }

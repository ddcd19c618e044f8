"""Toxicity screening with a convolutional classifier and per-language thresholds.

The model is trained on a bounded sample and has a fixed size, 16 MB by default. Texts are scored
in full, without a shuffle. Thresholds are calibrated on all labels not used for training.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from siftline.errors import require_at_least_one
from siftline.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    text_bytes,
    exclude_documents,
)
from siftline.llm.text_cnn import NetworkSettings, TextCnn, train
from siftline.llm.words import map_text_slices
from siftline.operators.joins import LookupTable
from siftline.workspace import materialize_as_parquet

_SCORE_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and threshold calibration.

    One in ``calibration_folds`` labels is held out for calibration. Training samples the rest in
    order of id hash, up to ``max_rows_per_class`` and ``max_bytes_per_class`` for each class.
    Unsampled labels are also used for calibration. A language with fewer than
    ``min_calibration_rows`` calibration texts in either class uses ``default_threshold``.
    """

    max_rows_per_class: int = 5000
    max_bytes_per_class: int = 20_000_000
    calibration_folds: int = 5
    min_calibration_rows: int = 10
    default_threshold: float = 0.7
    network: NetworkSettings = NetworkSettings()

    def __post_init__(self):
        require_at_least_one(
            max_rows_per_class=self.max_rows_per_class,
            calibration_folds=self.calibration_folds,
            min_calibration_rows=self.min_calibration_rows,
        )


def screen_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and classify every row of ``documents``.

    Returns ``doc_id``, ``text_crc32``, ``lang``, a ``score`` from 0 to 1, the language's
    ``threshold``, and ``rejected`` (``score >= threshold``). Scores depend only on the text, and
    null texts are treated as empty. A null language forms its own group. Labels that are null,
    conflicting or have no matching document are ignored; with no usable labels, every score is 0.5.
    Null and duplicate ids pass through, and other columns are ignored.
    """
    labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("share"))
        .filter(col("share").isin(0, 1))
        .select("doc_id", col("share").cast("int").alias("toxic"))
    )
    is_holdout = (
        pmod(xxhash64(lit("fold"), "doc_id"), lit(settings.calibration_folds)) == 0
    )
    model, training_ids = _fit_on_sample(
        documents, labels.filter(~is_holdout), settings
    )
    score = toxicity_score(col("text"), model).alias("score")
    scored = materialize_as_parquet(documents.select(*document_key(), "lang", score))
    labelled = (
        scored.join(labels, "doc_id")
        .join(broadcast(training_ids.withColumn("fitted", lit(True))), "doc_id", "left")
        .withColumn("score", when(col("fitted").isNull(), col("score")))
    )
    thresholds = calibrate_thresholds(labelled, settings)
    threshold = coalesce("threshold", lit(settings.default_threshold))
    with_thresholds = (
        LookupTable(thresholds, ["lang"])
        .attach(scored)
        .withColumn("threshold", threshold)
    )
    is_rejected = (col("score") >= col("threshold")).alias("rejected")
    return with_thresholds.select(
        *DOCUMENT_KEY, "lang", "score", "threshold", is_rejected
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Filter out documents rejected by ``screen_toxicity``, leaving other rows unchanged."""
    rejected = screen_toxicity(documents, labels, settings).filter("rejected")
    return exclude_documents(documents, rejected)


def toxicity_score(text: Column, model: TextCnn) -> Column:
    """Score a text from 0 to 1."""
    return map_text_slices(model.scores, "double", text)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> TextCnn:
    """Fit the model on a bounded, deterministic sample. Expects one 0/1 label per id."""
    return _fit_on_sample(documents, labels, settings)[0]


def _fit_on_sample(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[TextCnn, DataFrame]:
    """Return the trained model and the distinct ``doc_id`` values in its training sample."""
    hashed_labels = labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    ).select(
        "doc_id", "toxic", xxhash64(lit(settings.network.seed), "doc_id").alias("draw")
    )

    def limit_per_class(df: DataFrame, *sort_keys: str) -> DataFrame:
        clean, toxic = (
            df.filter(col("toxic") == label).orderBy(*sort_keys) for label in (0, 1)
        )
        max_rows = settings.max_rows_per_class
        return clean.limit(max_rows).union(toxic.limit(max_rows))

    sampled_labels = broadcast(
        limit_per_class(materialize_as_parquet(hashed_labels), "draw")
    )
    texts = documents.select(
        *document_key(), "text", length(text_bytes()).alias("size")
    )
    candidates = materialize_as_parquet(texts.join(sampled_labels, "doc_id"))

    # Duplicate ids can fan out the join, so reapply the row limit to bound each window partition.
    sort_keys = ("draw", "text_crc32")
    sizes = (
        candidates.drop("text")
        .filter(col("size") <= settings.max_bytes_per_class)
        .distinct()
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy(*sort_keys)
    )
    sizes = limit_per_class(sizes, *sort_keys).withColumn("so_far", cumulative_bytes)
    within_budget = broadcast(
        sizes.filter(col("so_far") <= settings.max_bytes_per_class)
    )
    sample = candidates.join(
        within_budget, list(sort_keys), "left_semi"
    ).dropDuplicates(list(sort_keys))
    sample = sample.toArrow().sort_by([(name, "ascending") for name in sort_keys])
    training_ids = documents.sparkSession.createDataFrame(
        sample.select(["doc_id"])
    ).distinct()
    return (
        train(sample["text"], sample["toxic"].to_numpy(), settings.network),
        training_ids,
    )


def calibrate_thresholds(
    scored: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Find the ``threshold`` with the best F1 per language from ``(lang, score, toxic)`` rows.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to the default. Scores
    are pre-aggregated into histogram bins, so a task handles only about 100 rows per language.

    A null score marks a training row. Training uses a larger fraction of the minority class, and F1
    depends on class balance, so scored rows are reweighted to the full size of their class.
    """
    score_bin = least(floor(col("score") * _SCORE_STEPS), lit(_SCORE_STEPS - 1))
    classes = ("toxic", "clean")
    is_scored = col("step").isNotNull()
    histograms = (
        scored.groupBy("lang", when(col("score").isNotNull(), score_bin).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .groupBy("lang")
        .agg(
            collect_list(when(is_scored, struct("step", *classes))).alias("bars"),
            *(F.sum(name).alias(f"all_{name}") for name in classes),
            *(F.sum(col(name) * is_scored.cast("int")).alias(name) for name in classes),
        )
        .filter(least(*classes) >= settings.min_calibration_rows)
    )

    def evaluate_threshold(min_bin: Column) -> Column:
        bins = F.filter("bars", lambda entry: entry["step"] >= min_bin)
        true_positives, false_positives = (
            aggregate(bins[name], lit(0.0), lambda total, count: total + count)
            * col(f"all_{name}")
            / col(name)
            for name in classes
        )
        threshold = min_bin / _SCORE_STEPS
        return struct(
            F.round(
                2
                * true_positives
                / (true_positives + false_positives + col("all_toxic")),
                12,
            ).alias("f1"),
            (-F.abs(threshold - settings.default_threshold)).alias("nearness"),
            threshold.alias("threshold"),
        )

    best = array_max(
        transform(sequence(lit(1), lit(_SCORE_STEPS - 1)), evaluate_threshold)
    )
    return histograms.select("lang", best["threshold"].alias("threshold"))

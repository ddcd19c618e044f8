"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, near duplicates and passages already seen in an earlier document, in that
order, then tokenizes and packs the rest. Each stage's output is materialized as Parquet in the
shared directory, so losing an executor only causes recomputation within the running stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.llm.corpus import DOCUMENTS, get_tokenizer_path
from siftline.llm.packing import pack_documents
from siftline.llm.queries import PACKING_TOKENIZER, load_training_labels
from siftline.llm.simhash import drop_near_duplicates
from siftline.llm.substring_dedup import without_repeated_passages
from siftline.llm.toxicity import drop_toxic
from siftline.operators.evaluation import ensure_parallelism
from siftline.workspace import materialize_as_parquet

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(
        _repartition_and_size_batches(docs), load_training_labels(spark, sf_dir)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked by a Hamming distance of up to 4."""
    return drop_near_duplicates(
        _repartition_and_size_batches(docs), shingle_words=4, max_distance=4
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and update ``n_chars``. Documents that become empty are kept."""
    return without_repeated_passages(_repartition_and_size_batches(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence."""
    return pack_documents(
        _repartition_and_size_batches(docs), get_tokenizer_path(PACKING_TOKENIZER)
    )


def _repartition_and_size_batches(docs: DataFrame) -> DataFrame:
    """Repartition to use every core, and cap the Arrow batch size unless it is already configured.

    Python workers are reused across stages, and both they and the JVM's direct buffers retain the
    memory allocated for the largest batch.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return ensure_parallelism(docs, "doc_id")


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the documents and run all stages in order, each on the previous stage's full output."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs

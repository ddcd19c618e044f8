"""Read records from CSV files of any size by processing blocks of lines in parallel.

Spark's CSV reader either splits a file and breaks quoted newlines, or reads it in a single task
and assumes that all line endings match the first. Files are therefore read as plain lines. A first
pass collects each block's first line and quote state transition; composing the transitions gives
each block's initial state. In most blocks, each line is one record. The rest are shuffled in short
runs of complete records to reassemble multiline records. Excluding single-line blocks from that
shuffle costs another scan of all files, so it is done only when they hold most of the bytes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    first,
    floor,
    lag,
    last,
    least,
    lit,
    log1p,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from siftline.functions.csv_text import ends_inside_quotes
from siftline.operators.joins import LookupTable
from siftline.workspace import checkpoint

LINE_OPTIONS = {"lineSep": "\n"}

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_RECORD_COLUMNS = ("position", "header_position", "layout", "line")

# Size of the ID range that monotonically_increasing_id reserves for each partition.
_POSITIONS_PER_TASK = 2**33

# Merging lines requires a sort, so spread each block across several tasks unless it is small.
_JOIN_TASKS_PER_BLOCK = 4
_MIN_JOIN_TASK_BYTES = 2 * 1024 * 1024


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as text lines and apply ``with_file_metadata``."""
    # The default depends on the number of live executors, so two passes could see different splits.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return with_file_metadata(spark.read.options(**LINE_OPTIONS).text(path))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the ``file`` ID and block byte range to each ``line`` of a batch or streaming source."""
    return text_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        col("value").alias("line"),
    )


class CsvRecords:
    """Headers and records from ``with_file_metadata`` output. Construction runs the first pass."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.withColumns(
            {
                "block": xxhash64("file", "start", "length"),
                "position": monotonically_increasing_id(),
            }
        ).withColumn("piece", _chunk_index(col("position")))
        self._blocks = checkpoint(_summarize_blocks(self._lines))
        is_multiline = col("has_breaks")
        length = col("length")
        num_tasks = least(length / _MIN_JOIN_TASK_BYTES, lit(_JOIN_TASKS_PER_BLOCK))
        self._totals = self._blocks.agg(
            _sum_where(is_multiline, length).alias("broken_bytes"),
            _sum_where(~is_multiline, length).alias("plain_bytes"),
            ceil(_sum_where(is_multiline, num_tasks)).alias("broken_tasks"),
            ceil(F.sum(num_tasks)).alias("all_tasks"),
            bool_or(ends_inside_quotes(col("header"), False)).alias(
                "has_broken_header"
            ),
        ).first()
        if self._totals.has_broken_header:
            headers = self._all().filter(col("position") == col("header_position"))
            headers = headers.select("header_position", col("record").alias("header"))
            self._blocks = checkpoint(
                self._blocks.drop("header").join(headers, "header_position", "left")
            )

    def headers(self) -> DataFrame:
        """Return each distinct ``header``, which is the first non-empty record of a file."""
        return self._blocks.select("header").dropna().distinct()

    def below_headers(self, layout: Column) -> DataFrame:
        """Return each non-empty data ``record`` with its ``position`` in read order.

        ``layout`` is computed from the ``header`` once per block and added to its records.
        """
        is_data = (col("position") != col("header_position")) & (col("record") != "")
        return self._all(layout).filter(is_data).drop("header_position")

    def _all(self, layout: Column | None = None) -> DataFrame:
        block_metadata = self._blocks.withColumn(
            "layout", lit(0) if layout is None else layout
        )
        lines = LookupTable(block_metadata.drop("header", "length"), ["block"]).attach(
            self._lines
        )
        split_error = raise_error(
            "the CSV files or their splits changed while they were read"
        )
        is_multiline = coalesce("has_breaks", split_error)
        single_line = lines.filter(~is_multiline).select(*_RECORD_COLUMNS)
        totals = self._totals
        if totals.broken_bytes == 0:
            records = single_line
        elif totals.broken_bytes < totals.plain_bytes:
            records = _merge_multiline_records(
                lines.filter(is_multiline), totals.broken_tasks
            ).union(single_line)
        else:
            # This filter drops no lines, but raises if a block was not seen in the first pass.
            records = _merge_multiline_records(
                lines.filter(is_multiline.isNotNull()), totals.all_tasks
            )
        return records.withColumn("record", _strip_trailing_cr(col("line"))).drop(
            "line"
        )


def _sum_where(condition: Column, value: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), substring(line, 1, F.length(line) - 1)).otherwise(
        line
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag lines that end in quotes when starting outside (``opens``) or inside (``keeps``)."""
    states = {"opens": False, "keeps": True}
    return lines.withColumns(
        {n: ends_inside_quotes(col("line"), s) for n, s in states.items()}
    )


def _chunk_index(position: Column) -> Column:
    """Return a line's chunk index within its task. Chunks start at 2,000 lines and grow by 6%.

    Geometric growth keeps the chunk count low however many lines a task reads. This matters in the
    first pass, which would fall back to sort-based aggregation once a task reached 128 groups.
    """
    return floor(16 * log1p(position % _POSITIONS_PER_TASK / 32_000))


def _record_group_id() -> Column:
    """Return the ``run`` ID shared by all records that start in a chunk, wherever they end."""
    return xxhash64("block", "piece")


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Compute the first line and quote state transition for each chunk of a block."""
    opens = col("opens")
    stays_open = col("keeps")
    position = col("position")
    is_non_empty = ~col("line").isin("", "\r")
    chunks = (
        _with_quote_transitions(lines)
        .groupBy("file", "start", "length", "block", "piece")
        .agg(
            min_by("line", when(is_non_empty, position)).alias("first_line"),
            F.min(when(is_non_empty, position)).alias("first_position"),
            F.max(when(opens == stays_open, struct(position, opens))).alias("reset"),
            collect_list(when(opens & ~stays_open, position)).alias("flips"),
            bool_or(opens).alias("may_open"),
            F.min(when(~stays_open, position)).alias("first_close"),
        )
    )
    # Reduce a chunk to its last reset (a line with a fixed end state) plus any later toggles.
    reset_position = coalesce("reset.position", lit(-1))
    is_toggled = size(F.filter("flips", lambda pos: pos > reset_position)) % 2 == 1
    transitions = {
        "opens": coalesce("reset.opens", lit(False)) != is_toggled,
        "keeps": coalesce("reset.opens", lit(True)) != is_toggled,
    }
    return chunks.withColumns(transitions).drop("flips")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's file header, multiline flag (``has_breaks``) and ``seams``.

    ``seams`` maps each chunk that starts inside quotes to the ``run`` of the unfinished record.
    Lines up to and including the chunk's ``first_close`` belong to that record.
    """
    file_window = Window.partitionBy("file").orderBy("start", "piece")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    may_start_record = ~col("before") | col("first_close").isNotNull()
    chunks = _with_quote_state(_summarize_chunks(lines), file_window)
    chunks = chunks.withColumn(
        "before", _starts_inside_quotes(file_window)
    ).withColumns(
        {
            "run": last(
                when(may_start_record, _record_group_id()), ignorenulls=True
            ).over(preceding),
            "header": _strip_trailing_cr(
                first("first_line", ignorenulls=True).over(whole_file)
            ),
            "header_position": first("first_position", ignorenulls=True).over(
                whole_file
            ),
        }
    )
    continuation = when(col("before"), struct("piece", struct("run", "first_close")))
    return (
        chunks.groupBy("file", "block", "length", "header", "header_position")
        .agg(
            bool_or(col("before") | col("may_open")).alias("has_breaks"),
            map_from_entries(collect_list(continuation)).alias("seams"),
        )
        .drop("file")
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``after``: whether each row ends inside quotes, assuming the first starts outside."""
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    opens = col("opens")
    stays_open = col("keeps")
    is_toggled = col("flipped")
    last_reset = last(
        when(opens == stays_open, opens != is_toggled), ignorenulls=True
    ).over(cumulative)
    df = df.withColumn(
        "flipped", count_if(opens & ~stays_open).over(cumulative) % 2 == 1
    )
    return df.withColumn("after", coalesce(last_reset, lit(False)) != is_toggled)


def _starts_inside_quotes(window: WindowSpec) -> Column:
    return lag("after", default=False).over(window)


def _merge_multiline_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``run`` and append continuation lines to the first line of each record."""
    continuation = try_element_at("seams", "piece")
    starts_in_chunk = continuation.isNull() | (
        col("position") > continuation["first_close"]
    )
    lines = lines.withColumn(
        "run", when(starts_in_chunk, _record_group_id()).otherwise(continuation["run"])
    )

    run_window = Window.partitionBy("run").orderBy("start", "position")
    starts_quoted = col("before")
    ends_quoted = col("after")
    record_no = count_if(~ends_quoted).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lines = _with_quote_state(
        _with_quote_transitions(lines.repartition(num_partitions, "run")), run_window
    )
    lines = lines.withColumns(
        {"before": _starts_inside_quotes(run_window), "record_no": record_no}
    )

    # Sort the first line last so that only its window frame contains the continuation lines.
    # Collecting them for every line would be quadratic in the record length.
    record_window = (
        Window.partitionBy("run", "record_no")
        .orderBy(when(starts_quoted, 0).otherwise(1))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rest = collect_list(when(starts_quoted, struct("start", "position", "line"))).over(
        record_window
    )
    merged_record = concat_ws("\n", "line", sort_array("rest")["line"])
    return (
        lines.withColumn("rest", rest)
        .filter(~starts_quoted)
        .withColumn("line", when(ends_quoted, merged_record).otherwise(col("line")))
        .select(*_RECORD_COLUMNS)
    )

"""Record validation, quarantine and error reporting for user API responses."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from siftline.functions.json_values import json_type
from siftline.functions.numeric import percent
from siftline.functions.text import has_content, normalize_label
from siftline.operators.evaluation import ensure_parallelism
from siftline.operators.validation import (
    BOOLEAN,
    DATE,
    INTEGER,
    NUMBER,
    TEXT,
    CheckRule,
    Field,
    ListOf,
    Record,
    TransformRule,
    Rule,
    between,
    explode_errors,
    failing_fields,
    is_valid,
    matches,
    get_rejected_records,
    get_valid_records,
    validate_json,
)
from siftline.sources.json_documents import (
    is_record,
    read_json_documents,
    require_usable_pages,
    explode_pages,
    unusable_pages,
)
from siftline.sources.sinks import save_tables
from siftline.sources.tables import USER_PAGES
from siftline.workspace import checkpoint, scratch_path

POSITION_COLUMNS = ("page_id", "idx")

# Basic email format: a local part, "@", and a domain containing a dot.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"

PROFILE = Record(
    Field("country", TEXT),
    Field("tier", TEXT),
    Field("score", NUMBER, [between(0, 100)]),
)
USER = Record(
    Field("id", INTEGER),
    Field("username", TEXT),
    Field("email", TEXT, [matches(EMAIL_PATTERN, "an e-mail address")]),
    Field("age", INTEGER, [between(0, 120)]),
    Field("is_active", BOOLEAN),
    Field("signup_date", DATE),
    Field("profile", PROFILE),
    Field("tags", ListOf(TEXT), optional=True),
)

ACCOUNT_QUALITY_RULES = (
    ("profile.tier", TransformRule(normalize_label)),
    ("username", CheckRule("blank", "must not be blank", has_content)),
)


@dataclass(frozen=True)
class ValidatedUsers:
    """Validation output: valid users, quarantined records and unusable pages."""

    users: DataFrame
    quarantine: DataFrame
    unusable_pages: DataFrame

    def verdicts(self) -> DataFrame:
        """Return one validation result per record, with the paths of its failing fields."""
        passed = self.users.select(*POSITION_COLUMNS, lit(True), lit(""))
        failed = self.quarantine.select(*POSITION_COLUMNS, lit(False), failing_fields())
        return passed.union(failed).toDF(*POSITION_COLUMNS, "is_valid", "bad_fields")

    def counts(self) -> DataFrame:
        """Return one row with the total, valid and invalid record counts."""
        return self.verdicts().agg(
            count("*").alias("total"),
            count_if("is_valid").alias("valid"),
            count_if(~col("is_valid")).alias("invalid"),
        )


def validate_pages(pages: DataFrame, schema: Record = USER) -> DataFrame:
    """Return the position, typed ``record`` and ``errors`` of each record in the usable pages."""
    records = (
        explode_pages(pages).filter(is_record()).select(*POSITION_COLUMNS, "element")
    )
    return validate_json(records, "element", schema)


def split_pages_by_validity(pages: DataFrame, schema: Record = USER) -> ValidatedUsers:
    """Split responses into typed users, rejected records and unusable pages, in one pass."""
    exploded = explode_pages(ensure_parallelism(pages, "page_id"), with_text=True)
    rejected_json = when(~is_valid(), col("record_json"))
    validated = checkpoint(
        validate_json(exploded, "element", schema).withColumn(
            "record_json", rejected_json
        )
    )
    return ValidatedUsers(
        users=get_valid_records(validated, *POSITION_COLUMNS),
        quarantine=get_rejected_records(
            validated.filter(is_record()), *POSITION_COLUMNS, "record_json"
        ),
        unusable_pages=unusable_pages(validated),
    )


def write_validated_users(
    pages: DataFrame, output_dir: str, schema: Record = USER
) -> ValidatedUsers:
    """Write the tables ``users``, ``quarantine``, ``unusable_pages`` and ``counts``."""
    stored = ValidatedUsers(
        **save_tables(vars(split_pages_by_validity(pages, schema)), output_dir)
    )
    save_tables({"counts": stored.counts()}, output_dir)
    return stored


def run_user_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    json_lines: bool = False,
    strict: bool = False,
) -> ValidatedUsers:
    """Validate a directory of JSON responses. See ``read_json_documents`` for the read options."""
    return write_validated_users(
        read_json_documents(spark, input_dir, json_lines, strict), output_dir
    )


def describe_elements(pages: DataFrame) -> DataFrame:
    """Return the position, JSON type, key count and text of each record in the usable pages."""
    element_map = col("element").try_cast("map<string, variant>")
    records = explode_pages(pages, with_text=True).filter(is_record())
    return records.select(
        *POSITION_COLUMNS,
        json_type(col("element")).alias("json_type"),
        array_size(map_keys(element_map)).alias("n_keys"),
        "record_json",
    )


def scan_folder(
    spark: SparkSession, input_dir: str, json_lines: bool = False, strict: bool = False
) -> DataFrame:
    """Apply ``describe_elements`` to a directory of JSON responses."""
    return describe_elements(read_json_documents(spark, input_dir, json_lines, strict))


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(USER_PAGES.load(spark, data_dir), "page_id")


def validate_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid users, quarantine invalid ones, and return each record's validation result."""
    output_dir = output_dir or scratch_path(spark, "users")
    return write_validated_users(
        USER_PAGES.load(spark, data_dir), output_dir
    ).verdicts()


def scan_json_envelope(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List the raw records in the responses. With ``strict``, an unusable page raises an error."""
    pages = _load_pages(spark, data_dir)
    return describe_elements(require_usable_pages(pages) if strict else pages)


def valid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass every rule as a flat, typed table."""
    users = get_valid_records(
        validate_pages(_load_pages(spark, data_dir)), *POSITION_COLUMNS
    )
    flattened_columns = (
        "profile.*" if name == "profile" else name for name in users.columns
    )
    return users.select(*flattened_columns).withColumn("age", col("age").cast("int"))


def user_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failing field of each record, with the error kind."""
    return explode_errors(
        validate_pages(_load_pages(spark, data_dir)), *POSITION_COLUMNS
    )


def user_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's parse status and its valid and invalid record counts."""
    n_records = count("idx")
    n_valid = count_if(is_valid())
    return (
        validate_json(explode_pages(_load_pages(spark, data_dir)), "element", USER)
        .groupBy("page_id", "verdict")
        .agg(
            n_records.alias("n_records"),
            n_valid.alias("n_valid"),
            (n_records - n_valid).alias("n_invalid"),
        )
    )


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by field and kind, treating all items of an array as one field."""
    error_keys = transform(
        "errors",
        lambda error: struct(
            regexp_replace(error["field"], r"\.[0-9]+\z", ".*").alias("field"),
            error["kind"].alias("kind"),
        ),
    )
    # There are few distinct error patterns, so this aggregate is small. It includes valid records.
    pattern_counts = checkpoint(
        validate_pages(_load_pages(spark, data_dir))
        .groupBy(error_keys.alias("faults"))
        .agg(count("*").alias("records"))
    )
    n_errors = col("records") * size(
        F.filter("faults", lambda key: key == col("fault"))
    )
    return (
        pattern_counts.withColumn("fault", explode(array_distinct("faults")))
        .groupBy("fault.field", "fault.kind")
        .agg(F.sum(n_errors).alias("n_errors"), F.sum("records").alias("n_records"))
        .withColumn(
            "pct",
            percent(col("n_records"), pattern_counts.agg(F.sum("records")).scalar()),
        )
    )


def user_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the valid records by country and tier."""
    return (
        valid_users(spark, data_dir)
        .groupBy("country", "tier")
        .agg(
            count("*").alias("cnt"),
            avg("age").alias("avg_age"),
            avg("score").alias("avg_score"),
            percent(count_if("is_active"), count("*")).alias("active_pct"),
        )
    )


def custom_field_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, Rule]] = ACCOUNT_QUALITY_RULES,
) -> DataFrame:
    """Validate users with additional rules, given as (dotted field path, rule) pairs."""
    schema = USER
    for path, rule in rules:
        schema = schema.with_rules(path, rule)
    return validate_pages(_load_pages(spark, data_dir), schema).select(
        *POSITION_COLUMNS,
        is_valid().alias("is_valid"),
        failing_fields().alias("bad_fields"),
        when(is_valid(), col("record.profile.tier")).alias("tier"),
    )

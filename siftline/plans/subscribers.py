"""Subscriber loading, profiling and churn significance tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from siftline.functions.numeric import percent, round_half_even
from siftline.functions.parsing import parse_decimal, parse_whole_number, tokens_to_null
from siftline.ml.features import FeatureSet
from siftline.ml.splits import CLASSES, filter_labelled_rows
from siftline.operators.profiling import FIVE_NUMBERS, describe_groups, profile_table
from siftline.operators.significance import chi_square_tests, contingency, welch_tests
from siftline.sources.csv_files import read_text_csv
from siftline.sources.tables import NEW_SUBSCRIBERS, SUBSCRIBERS
from siftline.workspace import checkpoint

KEY = "customer_id"
LABEL = "churn"
FEATURES = FeatureSet(
    numeric=(
        "senior",
        "tenure_months",
        "monthly_charges",
        "total_charges",
        "num_services",
    ),
    categorical=("gender", "contract", "payment_method"),
)

_COLUMN_PARSERS = {
    "gender": tokens_to_null,
    "senior": parse_whole_number,
    "tenure_months": parse_whole_number,
    "monthly_charges": parse_decimal,
    "total_charges": parse_decimal,
    "contract": tokens_to_null,
    "payment_method": tokens_to_null,
    "num_services": parse_whole_number,
    LABEL: parse_whole_number,
}


def cast_subscriber_columns(raw_df: DataFrame) -> DataFrame:
    """Parse the raw string columns. Missing-value tokens and unparseable numbers become null."""
    return raw_df.withColumns(
        {
            name: parser(col(name))
            for name, parser in _COLUMN_PARSERS.items()
            if name in raw_df.columns
        }
    )


def read_subscribers(
    spark: SparkSession, input_dir: str, labelled: bool = True
) -> DataFrame:
    """Read subscriber CSV files as a typed table, with or without the ``churn`` label."""
    columns = (SUBSCRIBERS if labelled else NEW_SUBSCRIBERS).columns
    return cast_subscriber_columns(
        read_text_csv(spark, input_dir, columns, optional=())
    )


def load_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber table from ``data_dir`` and cast its columns."""
    return cast_subscriber_columns(SUBSCRIBERS.load(spark, data_dir))


def churn_label() -> Column:
    """Map churn 0 to ``Retained``, 1 to ``Churned`` and any other value to null."""
    return when(col(LABEL) == 0, "Retained").when(col(LABEL) == 1, "Churned")


def profile_columns(subscribers: DataFrame) -> DataFrame:
    """Profile each column's type and missing values, and each numeric feature's distribution."""
    return profile_table(subscribers, FEATURES.numeric)


def profile_classes(subscribers: DataFrame) -> DataFrame:
    """Return count, percentage, mean charges and mean tenure per churn value, including null."""
    class_stats = checkpoint(
        subscribers.groupBy(LABEL).agg(
            count("*").alias("customers"),
            round_half_even(avg("monthly_charges"), 2).alias("avg_monthly_charges"),
            round_half_even(avg("tenure_months"), 2).alias("avg_tenure_months"),
        )
    )
    class_pct = percent(col("customers"), class_stats.agg(F.sum("customers")).scalar())
    return class_stats.select(
        LABEL,
        churn_label().alias("churn_label"),
        "customers",
        round_half_even(class_pct, 2).alias("ratio_pct"),
        "avg_monthly_charges",
        "avg_tenure_months",
    )


def compute_churn_rates(subscribers: DataFrame, by: str = "contract") -> DataFrame:
    """Return each group's churn rate as a percentage of its labelled subscribers."""
    n_labelled = count_if(col(LABEL).isin(*CLASSES))
    churn_rate = percent(count_if(col(LABEL) == 1), n_labelled)
    return (
        subscribers.dropna(subset=by)
        .groupBy(by)
        .agg(n_labelled.alias("labelled"), churn_rate.alias("churn_rate"))
    )


def compute_box_stats(
    subscribers: DataFrame, feature: str = "monthly_charges"
) -> DataFrame:
    """Return the five-number summary of a feature for churned and retained subscribers."""
    labelled_df = filter_labelled_rows(subscribers, LABEL).dropna(subset=feature)
    summary = describe_groups(labelled_df, feature, [LABEL])
    return summary.select(churn_label().alias("churn_label"), "cnt", *FIVE_NUMBERS)


def screen_features(
    subscribers: DataFrame, features: FeatureSet = FEATURES
) -> DataFrame:
    """Test each feature against churn: Welch's t-test if numeric, chi-square if categorical."""

    def standardize_results(results: DataFrame, test_name: str) -> DataFrame:
        return results.withColumns(
            {"test": lit(test_name), "dof": col("dof").cast("double")}
        ).select(
            "feature", "test", "n_rows", "statistic", "dof", "p_value", "significant"
        )

    return standardize_results(
        welch_tests(subscribers, features.numeric, LABEL), "welch"
    ).union(
        standardize_results(
            chi_square_tests(subscribers, features.categorical, LABEL), "chi_square"
        )
    )


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the subscriber table."""
    return profile_columns(load_subscribers(spark, data_dir))


def churn_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churned, retained and unlabelled subscribers."""
    return profile_classes(load_subscribers(spark, data_dir))


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate per contract type, for use in a bar chart."""
    return compute_churn_rates(load_subscribers(spark, data_dir))


def charges_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of monthly charges for churned and retained subscribers."""
    return compute_box_stats(load_subscribers(spark, data_dir))


def churn_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and churned subscribers per contract type."""
    table = contingency(load_subscribers(spark, data_dir), ["contract"], LABEL)
    return table.select("value", "n_neg", "n_pos").toDF(
        "contract", "retained", "churned"
    )


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean monthly charges differ between churned and retained subscribers."""
    result = welch_tests(load_subscribers(spark, data_dir), ["monthly_charges"], LABEL)
    return result.drop("feature", "n_rows").withColumnsRenamed(
        {
            "n_pos": "n_churned",
            "n_neg": "n_retained",
            "mean_pos": "mean_churned",
            "mean_neg": "mean_retained",
            "statistic": "t_stat",
        }
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether churn is independent of contract type."""
    result = chi_square_tests(load_subscribers(spark, data_dir), ["contract"], LABEL)
    return result.drop("feature").withColumnRenamed("statistic", "chi2")


def churn_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all features against churn, without correcting for multiple comparisons."""
    return screen_features(load_subscribers(spark, data_dir))

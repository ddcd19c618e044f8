"""Raw source tables for the queries, each stored as ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A named table with an explicit schema, which avoids schema inference."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [definition.split()[0] for definition in self.schema.split(",")]

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")


SHOP_EVENTS = Table(
    "shop_events",
    "event_id bigint, user_id bigint, event_type string, ts timestamp_ntz, amount double",
)
ACCESS_LOGS = Table(
    "access_logs",
    "line_no bigint, ip string, ts string, http_method string, path string, status string, "
    "bytes string, user_agent string",
)
ORDER_EXPORT = Table(
    "order_export",
    "row_no bigint, order_id string, order_date string, region string, category string, "
    "quantity string, unit_price string, discount string",
)
ORDER_FEED = Table(
    "order_feed",
    "order_id string, order_date date, region string, category string, quantity bigint, "
    "unit_price string, discount double, delivered_on date",
)
ORDER_FILES = Table("order_files", "file_id bigint, file_name string, csv_text string")
REGION_MANAGERS = Table("region_managers", "region string, manager string")
USER_PAGES = Table(
    "user_pages", "page_id bigint, fetched_at timestamp_ntz, body string"
)
PRODUCT_REQUESTS = Table(
    "product_requests", "product_id bigint, requested_at timestamp_ntz"
)
PRODUCT_REPLIES = Table(
    "product_replies",
    "product_id bigint, call_no bigint, latency_ms int, http_status int, body string",
)
NEW_SUBSCRIBERS = Table(
    "new_subscribers",
    "customer_id string, gender string, senior string, tenure_months string, "
    "monthly_charges string, total_charges string, contract string, payment_method string, "
    "num_services string",
)
SUBSCRIBERS = Table("subscribers", f"{NEW_SUBSCRIBERS.schema}, churn string")

"""The shop's stored tables, each a ``<name>.parquet`` file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.feeds import FEEDS, Feed

# Raw lines as stored by a collector. seq increases in arrival order.
LINE_SCHEMA = "seq BIGINT, received_at TIMESTAMP_NTZ, line STRING"

SCHEMAS = {
    "behavior_events": "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts TIMESTAMP_NTZ",
    "ad_clicks": "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts TIMESTAMP_NTZ",
    "login_events": "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, ts TIMESTAMP_NTZ",
    "order_events": "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, ts TIMESTAMP_NTZ",
    "receipt_events": "seq BIGINT, tx_id STRING, pay_channel STRING, ts TIMESTAMP_NTZ",
    "marketing_events": "user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    **dict.fromkeys(FEEDS, LINE_SCHEMA),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's stored lines and return the valid events."""
    return feed.events(read_table(spark, data_dir, feed.name))

"""Sink that publishes text records to a Kafka topic, or to a directory of text files used in its place."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.sources.lines import KafkaTopic, TextFiles


def send_records(records_df: DataFrame, target: KafkaTopic | TextFiles) -> None:
    """Write ``(record_key, value)`` rows in parallel from the executors. Text file targets store only the values."""
    if isinstance(target, KafkaTopic):
        messages_df = records_df.select(col("record_key").alias("key"), "value")
        messages_df.write.format(target.connector).mode("append").options(
            **target.producer_options()
        ).save()
    else:
        records_df.select("value").write.mode("append").text(target.path)

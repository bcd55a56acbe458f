"""Streaming deduplication of redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.functions.time import interval
from eventlens.sinks.folders import BatchFolder
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job
from eventlens.streaming.watermarks import ONE_MILLISECOND, with_event_time


def deduplicate_events(job: Job, sink: BatchFolder) -> Job:
    """Deduplicate events on the columns of ``sink``, which include ``ts``, and write each first occurrence.

    Duplicates within a micro-batch are removed before the shuffle, and the state store holds one row per distinct
    event. If the job limits lateness, a watermark evicts rows whose duplicates would be rejected as late anyway.
    """

    def deduplicate_batch(batch: MicroBatch) -> DataFrame:
        return batch.events.select(*sink.schema.names).distinct()

    def deduplicate_stream(events: DataFrame) -> DataFrame:
        return with_event_time(
            events, job.lateness, col("ts") + interval(ONE_MILLISECOND)
        ).dropDuplicates()

    return job.relay(
        "first_arrivals",
        sink.schema,
        deduplicate_batch,
        [deduplicate_stream],
        sink.write,
    )

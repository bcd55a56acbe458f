"""Sessions on a stream, which late events extend and join."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.functions.time import Duration, micros_between
from eventlens.operators.sessions import join_fragments, session_fragments
from eventlens.session import cached
from eventlens.sinks.folders import Notes
from eventlens.sinks.upserts import UpsertTable, difference
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job


def maintain_sessions(
    job: Job, gap: Duration, counts: Mapping[str, Column], sessions: UpsertTable
) -> Job:
    """Keep ``sessions``, a table whose time is ``last_ts``, equal to the sessions of all events so far.

    A stored session can only meet new events if it ends after them by less than the longest session so far.
    That bound is noted with each micro-batch, so a stray old event reads only the hours that follow it.
    """
    keys = sessions.keys
    longest = Notes(job.internal / "longest_session")

    def merge(batch: MicroBatch) -> None:
        earlier = sessions.batch_ids(batch.id)
        longest_us = int(longest.read(earlier[-1])) if earlier else 0
        ends = batch.times.widened(gap, gap).widened(
            later=timedelta(microseconds=longest_us)
        )
        with cached(
            sessions.read(batch.id, ends, like=batch.events.select(*keys))
        ) as near:
            fragments = session_fragments(batch.events, keys, gap, counts).unionByName(
                near
            )
            sessions.write(
                difference(near, join_fragments(fragments, keys, gap, list(counts))),
                batch.id,
            )
        length_us = F.max(micros_between(col("first_ts"), col("last_ts")))
        longest.write(
            str(
                max(
                    sessions.upserted([batch.id]).agg(length_us).first()[0] or 0,
                    longest_us,
                )
            ),
            batch.id,
        )

    return job.step(merge)

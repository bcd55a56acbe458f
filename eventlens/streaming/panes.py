"""Incremental window aggregation, where each new event updates every window that contains it."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.operators.windows import PanedQuery
from eventlens.sinks.upserts import UpsertTable
from eventlens.streaming.intake import MicroBatch
from eventlens.streaming.job import Job


def maintain_windows(
    job: Job,
    get_events: Callable[[MicroBatch], DataFrame],
    query: PanedQuery,
    result: UpsertTable,
) -> Job:
    """Incrementally maintain ``result`` as the output of ``query`` over the events of all micro-batches so far.

    Events are merged into a working table of panes, one row per pane and key rather than one per window and
    key, and windows that contain a changed pane are recomputed with batch operators. Unlike a streaming plan,
    this supports ranking and a second aggregation while the window is still open.

    If the result includes the pane keys, only the changed keys are read. A ranking also reads the currently
    ranked keys; counts only increase, so no other key can enter it.
    """
    panes = job.memory("panes", query.keys, "pane_end")
    window_size = query.windows.size
    has_key_columns = bool(query.keys) and set(query.keys) <= set(result.schema.names)
    is_ranking = has_key_columns and not set(query.keys) <= set(result.keys)

    def refresh_windows(batch: MicroBatch) -> None:
        pane_ends = batch.times.widened(later=query.windows.pane)
        changed_panes = panes.merge(
            query.panes(get_events(batch)), batch.id, pane_ends, *query.merges
        )
        if not panes.batch_ids(batch.id):
            result.write(query.finish(changed_panes), batch.id)
            return
        window_ends = batch.times.widened(later=window_size)
        keys = changed_panes.select(*query.keys) if has_key_columns else None
        if is_ranking:
            keys = keys.union(result.read(batch.id, window_ends).select(*query.keys))
        window_panes = panes.read(
            times=window_ends.widened(earlier=window_size - query.windows.pane),
            like=keys,
        )
        result.write(
            query.finish(window_panes).filter(window_ends.contain("window_end")),
            batch.id,
        )

    return job.step(refresh_windows)

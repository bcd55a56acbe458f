"""Console sink for inspecting results."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import scratch_path


def write_console(
    rows: DataFrame, label: str | None = None, limit: int | None = None
) -> StreamingQuery | None:
    """Print a DataFrame without truncation, or start a streaming query that prints each micro-batch.

    ``label`` prefixes each row to distinguish outputs that share a console. Rows are fetched one
    partition at a time, and ``limit`` caps the number printed per batch.
    """
    if rows.isStreaming:
        writer = rows.writeStream.foreachBatch(
            lambda batch_df, _: write_console(batch_df, label, limit)
        )
        return writer.start(
            checkpointLocation=scratch_path(rows.sparkSession, "console")
        )
    prefix = "" if label is None else f"{label}> "
    for row in (rows if limit is None else rows.limit(limit)).toLocalIterator():
        # Use a single write per row so output from concurrent queries does not interleave mid-line.
        sys.stdout.write(
            prefix
            + ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            + "\n"
        )
    return None

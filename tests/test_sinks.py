import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from eventlens import session
from eventlens.functions.ranges import TimeRanges
from eventlens.paths import SharedPath
from eventlens.session import Checkpoints, scratch_path, get_shared_dir
from eventlens.sinks.console import write_console
from eventlens.sinks.folders import (
    BatchFolder,
    BatchStateStore,
    list_numeric_suffixes,
    store,
)
from eventlens.sinks.upserts import UpsertTable
from tests.helpers import Inbox, assert_rows, at, create_df

SCHEMA = "key STRING, value BIGINT"
TIMESTAMPED_SCHEMA = "key STRING, ts TIMESTAMP_NTZ, value BIGINT"


@pytest.fixture
def path(spark, tmp_path):
    return SharedPath(spark, str(tmp_path / "out"))


def test_batch_writes_are_idempotent(spark, path):
    folder = BatchFolder(path, SCHEMA)
    assert_rows(folder.read(), [])
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        folder.write(create_df(spark, [("a", value)], SCHEMA), batch_id)
    assert_rows(folder.read(), [("a", 1), ("a", 3)])
    assert_rows(spark.read.parquet(str(path)), [("a", 1, 0), ("a", 3, 1)])


def test_failed_write_leaves_no_partial_output(spark, path):
    folder = BatchFolder(path, SCHEMA)
    with pytest.raises(Exception, match="disk on fire"):
        folder.write(
            spark.range(4, numPartitions=1).selectExpr(
                "'a' AS key", "if(id < 3, id, raise_error('disk on fire')) AS value"
            ),
            0,
        )
    assert path.child_names() == []


def test_upsert_table_keeps_latest_row_per_key_across_snapshots_and_restarts(
    spark, path
):
    choice, expected = random.Random(0).choice, {}
    for batch_id in range(12):
        if batch_id in (0, 8):
            table = UpsertTable(path, TIMESTAMPED_SCHEMA, ["key"], "ts")
            table.snapshot_every = 2
        previous_state = dict(expected)
        changes = {
            (choice(["a", None]), at(choice([0, 1, 3600, 7200]))): choice(
                [batch_id, None]
            )
            for _ in range(4)
        }
        change_rows = [(*key, value, value is None) for key, value in changes.items()]
        table.write(
            create_df(spark, change_rows, f"{TIMESTAMPED_SCHEMA}, deleted BOOLEAN"),
            batch_id,
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows(table.read(), [(*key, value) for key, value in expected.items()])
    reopened = UpsertTable.open(spark, str(path))
    assert_rows(
        reopened.read(before=11),
        [(*key, value) for key, value in previous_state.items()],
    )
    null_key_df = reopened.read(like=create_df(spark, [(None,)], "key STRING"))
    assert_rows(
        null_key_df,
        [(*key, value) for key, value in expected.items() if key[0] is None],
    )


def test_merging_old_row_reads_and_rewrites_only_affected_hour_partitions(spark, path):
    table = UpsertTable(path, TIMESTAMPED_SCHEMA, ["key"], "ts")
    old_ts = datetime(1975, 7, 9)
    table.write(
        create_df(
            spark,
            [("a", at(hour * 3600), 1) for hour in range(20)] + [("a", old_ts, 1)],
            TIMESTAMPED_SCHEMA,
        ),
        0,
    )
    table.compact(before=1)
    ranges = TimeRanges.covering([(old_ts, old_ts), (at(0), at(0))])
    assert len(table.read(times=ranges).inputFiles()) == 2
    updates_df = create_df(
        spark, [("a", old_ts, 5), ("a", at(0), 1)], TIMESTAMPED_SCHEMA
    )
    assert_rows(
        table.merge(updates_df, 1, ranges, F.sum("value").alias("value")),
        [("a", old_ts, 6), ("a", at(0), 2)],
    )
    table.compact(before=2)
    assert len(list_numeric_suffixes(path / "snapshots" / "batch=1", "hour=")) == 2
    assert table.read().agg(count("*"), F.sum("value")).first() == (21, 27)


def test_excess_time_ranges_are_merged_across_smallest_gaps():
    times = [datetime(1975, 1, 1), *(at(hour * 3600) for hour in range(500))]
    ranges = TimeRanges.covering((time, time) for time in times)
    assert len(ranges.stretches) == 100 and ranges.stretches[0] == (times[0], times[0])
    assert all(ranges.overlap(time, time + timedelta(seconds=1)) for time in times)


def test_state_store_deletes_only_versions_written_by_current_run(spark, path):
    BatchStateStore(path, SCHEMA).write(create_df(spark, [("a", 0)], SCHEMA), 0)
    state_store = BatchStateStore(path, SCHEMA)
    for batch_id in (1, 2, 5, 7):
        state_store.write(create_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert state_store.batch_ids() == [0, 5, 7]
    assert_rows(state_store.read(before=7), [("a", 5)])


def test_store_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        store(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_console_sink_labels_batch_and_streaming_output(spark, tmp_path, capsys):
    df = create_df(spark, [("a", value) for value in range(30)], SCHEMA)
    write_console(df, label="matched")
    write_console(df, label="few", limit=2)
    stdout = capsys.readouterr().out
    assert (
        all(f"matched> key=a, value={value}\n" in stdout for value in range(30))
        and stdout.count("few> ") == 2
    )
    feed = Inbox(tmp_path / "inbox")
    feed.deliver("one", "two")
    query = write_console(feed.source.stream(spark), label="lines")
    query.processAllAvailable()
    query.stop()
    assert capsys.readouterr().out.count("lines> ") == 2


def test_scratch_paths_use_shared_dir_and_cluster_requires_checkpoint_dir(
    spark, monkeypatch
):
    assert scratch_path(spark, "x").startswith(get_shared_dir(spark))
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    cluster_session = spark.newSession()
    monkeypatch.setattr(
        session,
        "is_single_machine",
        lambda spark_session: spark_session is not cluster_session,
    )
    monkeypatch.setattr(cluster_session.conf, "get", lambda key, default: default)
    monkeypatch.setattr(cluster_session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_saving_checkpoint_deletes_previous_checkpoint(spark):
    checkpoints = Checkpoints()
    first_df = checkpoints.save(spark.range(3))
    first_file = SharedPath(spark, first_df.inputFiles()[0])
    assert_rows(
        checkpoints.save(first_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not first_file.exists()

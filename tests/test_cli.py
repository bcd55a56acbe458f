import inspect
import pkgutil
from importlib import import_module

import pytest

import eventlens.jobs
from eventlens import cli
from eventlens.cli import JOBS, main
from eventlens.sinks.upserts import UpsertTable
from tests.helpers import Inbox, assert_rows, at, epoch


def test_every_job_has_a_command():
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(eventlens.jobs.__path__, "eventlens.jobs.")
    ]
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and "output" in inspect.signature(function).parameters
            ):
                assert function in JOBS, name


def test_job_runs_from_text_source_with_options(spark, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text(
        f"1,create,,{epoch(0)}\n2,create,,{epoch(0)}\n1,pay,a,{epoch(59)}\n2,pay,b,{epoch(60)}\n"
    )
    source = f"text:{tmp_path}/orders.csv"
    output = tmp_path / "out"
    options = [
        "--timeout",
        "1 minute",
        "--lateness",
        "none",
        "--mode",
        "finish",
        "--show",
    ]
    main(["order-timeouts", "--source", source, "--output", str(output), *options])
    timeouts = UpsertTable.open(spark, str(output / "timeouts")).read()
    assert_rows(timeouts.select("order_id", "deadline"), [(2, at(60))])
    assert "paid> create_seq=1, order_id=1, status=paid" in capsys.readouterr().out


def test_rate_limited_backlog_updates_key_value_store_per_batch(
    spark, tmp_path, monkeypatch
):
    class LoggingClient:
        def hset(self, name, mapping):
            with (tmp_path / "store.log").open("a") as log:
                log.writelines(
                    f"{name} {field} {value}\n" for field, value in mapping.items()
                )

        def close(self):
            pass

    monkeypatch.setattr(cli, "redis_at", {"redis://cache": LoggingClient}.get)
    feed_dir = Inbox(tmp_path / "inbox")
    for user in (1, 2):
        feed_dir.deliver(f"{user},1,1,pv,{epoch(0)}")
    options = [
        "--bytes-per-batch",
        "1",
        "--key-value",
        "redis://cache",
        "visitors",
        "window_end",
        "uv",
    ]
    main(
        [
            "bitmap-visitors",
            "--source",
            str(feed_dir.folder),
            "--output",
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert (tmp_path / "store.log").read_text().splitlines() == [
        f"visitors {at(3600)} {count}" for count in (1, 2)
    ]


def test_batch_jobs_and_multiple_sources(spark, data_root, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    main(
        [
            "publish-behaviors",
            "--behaviors",
            f"{data_dir}/behavior_events.parquet",
            "--target",
            f"text:{tmp_path}/records",
        ]
    )
    assert "could not be written" in capsys.readouterr().out
    sources = [
        f"behavior_lines=text:{tmp_path}/records",
        f"login_lines={data_dir}/login_lines.parquet",
    ]
    main(["quarantine", "--output", f"{tmp_path}/out", "--sources", *sources])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected").select("feed").distinct(),
        [("login_lines",)],
    )


def test_query_result_is_printed_or_written_to_parquet(
    spark, data_root, tmp_path, capsys
):
    command = ["query", "page_views_history", "--data", str(data_root / "sf0.001")]
    main(command)
    assert "window_end" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["window_end", "pv"]


@pytest.mark.parametrize(
    "wrong", [["--size", "60"], ["--source", "socket://nowhere"], ["--mode", "forever"]]
)
def test_invalid_options_are_rejected_before_spark_starts(wrong):
    with pytest.raises(SystemExit):
        main(["page-views", "--source", "in", "--output", "out", *wrong])

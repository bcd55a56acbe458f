"""Command-line interface with one subcommand per job and options generated from each job function's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.time import Duration, as_timedelta
from eventlens.jobs import (
    ads,
    ingest,
    items,
    logins,
    marketing,
    orders,
    payments,
    profiles,
    traffic,
    web,
)
from eventlens.plans.catalog import PLANS
from eventlens.session import session_builder
from eventlens.sinks.console import write_console
from eventlens.sinks.folders import store
from eventlens.sinks.keyvalue import KeyValueHash, redis_at
from eventlens.sources.feeds import FEEDS, Feed
from eventlens.sources.lines import (
    Files,
    KafkaTopic,
    LineSource,
    ParquetFiles,
    TextFiles,
    open_source,
)
from eventlens.streaming.job import Job

JOBS = (
    ingest.ingest,
    ingest.quarantine,
    ingest.publish_behaviors,
    items.hot_items,
    items.live_leaderboard,
    items.merge_daily_views,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.bitmap_visitors,
    traffic.visitor_store,
    traffic.running_bitmap_visitors,
    traffic.sliding_visitor_estimates,
    traffic.visitor_sessions,
    traffic.store_visitor_summaries,
    traffic.store_known_users,
    web.hot_urls,
    marketing.marketing_total,
    marketing.marketing_by_channel,
    ads.click_blacklist,
    ads.clicks_by_province,
    ads.quota_by_arrival_clock,
    ads.quota_handover,
    ads.known_offender_filter,
    ads.route_clicks,
    logins.login_failure_bursts,
    logins.throttled_login_alerts,
    logins.late_logins,
    orders.order_timeouts,
    orders.final_order_timeouts,
    orders.order_notices,
    orders.order_lifecycle,
    orders.deduplicate_orders,
    orders.order_states,
    payments.reconcile_payments,
    payments.instant_payment_matches,
    payments.unconfirmed_transactions,
    profiles.user_profiles,
)


def duration(text: str) -> Duration:
    return as_timedelta(text)


def duration_or_none(text: str) -> Duration | None:
    return None if text.lower() == "none" else duration(text)


def feed(name: str) -> Feed:
    if name not in FEEDS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(FEEDS)}")
    return FEEDS[name]


def named_source(text: str) -> tuple[str, LineSource]:
    name, address = text.split("=", 1)
    return feed(name).name, open_source(address)


_ADDRESSES = "a Parquet path, text:PATH, kafka://SERVERS/TOPIC or socket://HOST:PORT"

# Maps each parameter type annotation to its add_argument() keyword arguments.
_OPTIONS = {
    str: {"metavar": "PATH"},
    int: {"type": int},
    bool: {"action": "store_true"},
    Duration: {"type": duration, "metavar": "DURATION"},
    Duration | None: {"type": duration_or_none, "metavar": "DURATION|none"},
    Feed: {"type": feed, "help": ", ".join(FEEDS)},
    DataFrame: {"metavar": "PATH", "help": "a Parquet table of typed events"},
    ParquetFiles: {
        "type": ParquetFiles,
        "metavar": "PATH",
        "help": "a Parquet file or folder",
    },
    LineSource: {"type": open_source, "metavar": "ADDRESS", "help": _ADDRESSES},
    KafkaTopic
    | TextFiles: {
        "type": open_source,
        "metavar": "ADDRESS",
        "help": "text:PATH or kafka://SERVERS/TOPIC",
    },
    Mapping[str, LineSource]: {
        "type": named_source,
        "nargs": "+",
        "metavar": "FEED=ADDRESS",
        "help": _ADDRESSES,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Event-time analytics for an online shop's logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_job(subparsers, job)
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a data folder.",
        epilog="\n".join(f"{name}: {plan.run.__doc__}" for name, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="the folder with the <table>.parquet tables",
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder; without it the rows are printed",
    )
    query_parser.add_argument(
        "--show-rows", type=int, metavar="N", help="print at most N rows"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    arguments.run(session_builder().getOrCreate(), arguments)


def _add_job(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.partition("\n")[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    signature = inspect.signature(job)
    for name, parameter in signature.parameters.items():
        if parameter.annotation is SparkSession:
            continue
        if parameter.default is parameter.empty:
            base_kwargs = {"required": True}
        else:
            base_kwargs = {
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            **(base_kwargs | _OPTIONS[parameter.annotation]),
        )
    if signature.return_annotation is Job:
        job_parser.add_argument(
            "--mode",
            choices=("catch-up", "finish", "follow"),
            default="catch-up",
            help="stop after what has arrived (the default), also declare the input complete, or keep running",
        )
        job_parser.add_argument(
            "--every",
            default="10 seconds",
            help="time between micro-batches",
            **_OPTIONS[Duration],
        )
        job_parser.add_argument(
            "--bytes-per-batch",
            type=int,
            help="pace a backlog of files to this much per micro-batch",
        )
        job_parser.add_argument(
            "--show",
            action="store_true",
            help="also print all new and changed rows, labelled",
        )
        job_parser.add_argument(
            "--show-rows", type=int, metavar="N", help="print at most N rows at a time"
        )
        job_parser.add_argument(
            "--key-value",
            nargs=4,
            metavar=("URL", "RESULT", "FIELD", "VALUE"),
            help="keep two columns of a result current in the Redis hash of its name",
        )
    job_parser.set_defaults(run=_run_job, job=job)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(arguments, parameter.name)
        if parameter.annotation is DataFrame:
            return spark.read.parquet(value)
        if parameter.annotation == Mapping[str, LineSource]:
            return {name: apply_rate_limit(source) for name, source in value}
        return apply_rate_limit(value)

    def apply_rate_limit(value):
        limit = getattr(arguments, "bytes_per_batch", None)
        return (
            replace(value, bytes_per_batch=limit) if isinstance(value, Files) else value
        )

    result = arguments.job(
        *map(resolve_argument, inspect.signature(arguments.job).parameters.values())
    )
    if isinstance(result, ingest.Delivery):
        print(
            f"sent {result.sent} events; {result.unwritable} could not be written as a line"
        )
    if not isinstance(result, Job):
        return
    if arguments.show:
        for name in result.results:
            result.forward(
                name,
                "console",
                partial(write_console, label=name, limit=arguments.show_rows),
            )
    if arguments.key_value:
        url, name, field_col, value_col = arguments.key_value
        result.forward(
            name,
            "key_value",
            KeyValueHash(redis_at(url), name, field_col, value_col).write,
        )
    if arguments.mode == "follow":
        result.follow(arguments.every)
    elif arguments.mode == "finish":
        result.finish()
    else:
        result.catch_up()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = PLANS[arguments.name].run(spark, arguments.data)
    if arguments.output:
        store(result, arguments.output)
    else:
        write_console(result, limit=arguments.show_rows)

"""A small edge-case dataset. All data, including the corrupted lines, is synthetic.

It covers a hot key with a third of the rows, ties, duplicates, nulls, case mismatches, events on window and
day boundaries, the minimum and maximum valid timestamps, and out-of-order lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from eventlens.analytics.marketing import OPTED_OUT_DEVICE_ID
from eventlens.sources.tables import SCHEMAS, table_path
from tests.helpers import EPOCH, MIDNIGHT, arrow_table

# Midnight, a model evaluation date, and a time in New York's daylight saving gap.
_HOT_TIMESTAMPS = (
    MIDNIGHT,
    MIDNIGHT,
    MIDNIGHT,
    datetime(2025, 3, 8),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 5),
)
_OFFSETS_S = (0, 0, 0, 0, 0, 0, -300, 60, 300, 900, 1200, 1800, 3600)
_EXTREME_TIMES = (EPOCH, EPOCH, EPOCH + timedelta(seconds=1), datetime(1975, 7, 9))
_MAX_TIME = datetime(2099, 12, 31, 23, 59, 59)
_ARCHIVE_ONLY_TIMES = (
    None,
    datetime(1969, 12, 31, 23, 59, 58, 500_000),
    datetime(2100, 1, 1),
    datetime(2400, 1, 1),
)
_IDS = (0, -7, 8, 9, 70, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63))


class _EdgeCaseGenerator(random.Random):
    def skewed(self, hot_value, *other_values):
        return hot_value if self.random() < 0.35 else self.choice(other_values)

    def time(self) -> datetime:
        if self.random() < 0.04:
            return self.choice(_EXTREME_TIMES)
        return self.choice(_HOT_TIMESTAMPS) + timedelta(
            seconds=self.choice(_OFFSETS_S) + self.randint(-6, 6)
        )

    def transaction(self) -> str:
        return self.skewed("000", "", "TX1", *[f"tx{i}" for i in range(40)])

    def behavior(self) -> tuple:
        code = self.skewed(
            "pv", "pv", "pv", "cart", "cart", "buy", "buy", "fav", "PV", " pv", ""
        )
        return (
            self.skewed(7, *_IDS),
            self.skewed(1, 1, 1, 1, 2, 3, 4, 2**40),
            self.skewed(5, 6, -1, 2**31 - 1),
            code,
        )

    def click(self) -> tuple:
        user_ad_pair = self.skewed(
            (7, 1), *[(user, ad) for user in _IDS[:4] for ad in (1, 2)]
        )
        return (
            *user_ad_pair,
            self.skewed("north", "North", "süd", ""),
            self.skewed("old town", "port", ""),
        )

    def login(self) -> tuple:
        ip = self.skewed(
            "192.0.2.1",
            "192.0.2.2",
            "2001:db8::1",
            "",
            f"192.0.2.{self.randint(3, 250)}",
        )
        return (
            self.skewed(7, *_IDS),
            ip,
            self.skewed(
                "fail", "fail", "fail", "fail", "success", "success", "FAIL", ""
            ),
        )

    def order(self) -> tuple:
        event_type = self.choice(
            ("create", "create", "pay", "pay", "modify", "Pay", "")
        )
        return (
            self.skewed(7, *_IDS, *range(100, 220)),
            event_type,
            "" if event_type == "create" else self.transaction(),
        )

    def receipt(self) -> tuple:
        return self.transaction(), self.choice(("wallet", "card", ""))

    def archived(self, seq: int, fields: tuple) -> tuple:
        ts = self.time() + timedelta(microseconds=self.choice((0,) * 12 + (1, 999_999)))
        if self.random() < 0.03:
            ts = self.choice(_ARCHIVE_ONLY_TIMES)
        return seq, *[None if self.random() < 0.03 else value for value in fields], ts

    def comma_line(self, fields: tuple, ts: datetime) -> str:
        return ",".join(map(str, (*fields, int((ts - EPOCH).total_seconds()))))

    def access_line(self, ts: datetime) -> str:
        offset = (
            "+0000"
            if self.random() < 0.9
            else self.choice(("+0800", "-0001", "+1800", "+1801", "+0060", "0800"))
        )
        url = self.skewed(
            "/",
            "/a",
            "/A",
            "/a?b=c,d",
            "/é",
            "/e\N{COMBINING ACUTE ACCENT}",
            "/～",
            "/\U0001f600",
            "/b",
            "/c",
        )
        ip = self.skewed("192.0.2.1", "", *[f"192.0.2.{host}" for host in range(2, 9)])
        return f"{ip} - - {ts:%d/%m/%Y:%H:%M:%S} {offset} GET {url}"

    def damaged(self, line: str, separator: str) -> str | None:
        if self.random() > 0.12:
            return line
        fields = line.split(separator)
        index = self.randrange(len(fields))
        field = fields[index]
        fields[index] = self.choice(
            (
                f"\t{field}\r",
                f"\0{field}",
                f"00{field}",
                f"+{field}",
                f"{field}.0",
                f'"{field}"',
                f"{field}000",
            )
            + (
                f"{field}\x7f",
                f"{field}\xa0",
                f"{field}\N{LINE SEPARATOR}",
                "١٢",
                "",
                "31/02/2025:00:00:00",
            )
        )
        corrupted = separator.join(fields)
        return self.choice(
            (corrupted,) * 6
            + (None, "", " \t", separator.join(fields[:-1]), f"{line}{separator}more")
        )

    def lines(self, make_line, separator: str, n_rows: int) -> list[tuple]:
        # Keep timestamps roughly ascending so that a lateness threshold drops some lines but not all.
        times = sorted(self.time() for _ in range(n_rows))
        times = [
            self.time() if self.random() < 0.1 and index > n_rows / 3 else ts
            for index, ts in enumerate(times)
        ]
        times = [
            ts + timedelta(seconds=self.randint(0, 3)) if ts.year == 2025 else ts
            for ts in times
        ]
        lines = [self.damaged(make_line(ts), separator) for ts in times] + [
            make_line(_MAX_TIME) for _ in range(6)
        ]
        for _ in range(n_rows // 20):
            index = self.randrange(n_rows)
            lines.insert(self.randrange(index, n_rows), lines[index])
        return [
            (10 * seq - 50, MIDNIGHT + timedelta(seconds=seq - n_rows // 2), line)
            for seq, line in enumerate(lines)
        ]


def generate_edge_case_tables(
    seed: int = 0, n_rows: int = 900
) -> dict[str, list[tuple]]:
    """Generate rows for every stored table, in random order."""
    generator = _EdgeCaseGenerator(seed)
    log_specs = (
        ("behavior_events", "behavior_lines", generator.behavior),
        ("ad_clicks", "ad_click_lines", generator.click),
        ("login_events", "login_lines", generator.login),
        ("order_events", "order_lines", generator.order),
        ("receipt_events", "receipt_lines", generator.receipt),
    )
    tables = {"access_lines": generator.lines(generator.access_line, " ", n_rows)}
    for archive_table, feed_table, make_fields in log_specs:
        tables[archive_table] = [
            generator.archived(3 * seq, make_fields()) for seq in range(n_rows)
        ]
        tables[feed_table] = generator.lines(
            lambda ts, make_fields=make_fields: generator.comma_line(make_fields(), ts),
            ",",
            n_rows,
        )
    marketing_rows = [
        (
            generator.skewed(
                "device-0",
                None,
                OPTED_OUT_DEVICE_ID,
                *[f"device-{i}" for i in range(1, 90)],
            ),
            generator.skewed(
                "CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall", None
            ),
            generator.skewed("social", "store", "Store", "search", "", None),
            int((generator.time() - EPOCH).total_seconds()) * 1000
            + generator.choice((0, 0, 999)),
        )
        for _ in range(n_rows)
    ]
    boundary_rows = [
        ("device-1", "CLICK", "store", ms)
        for ms in (-1, 0, 4102444799999, 4102444800000, 2**63 - 1, -(2**63))
    ]
    tables["marketing_events"] = marketing_rows + marketing_rows[:40] + boundary_rows
    values = (None, float("nan"), float("inf"), float("-inf"), -0.0, 0.1, 2.5, 1e6)
    tables["events"] = [
        (
            seq // 2,
            generator.archived(seq, ())[-1],
            1,
            generator.choice(("view", "View", None)),
            generator.choice(values),
            "{}",
        )
        for seq in range(n_rows // 3)
    ]
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), table_path(data_dir, name))
    return data_dir

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from eventlens.functions.hashing import bitmap_position
from eventlens.functions.time import (
    format_time,
    from_epoch,
    from_instant,
    to_micros,
    period_end,
    to_epoch,
    to_instant,
)
from tests.helpers import EPOCH, assert_rows, create_df, settings


def test_to_micros_accepts_strings_and_timedeltas():
    assert to_micros("5 minutes") == to_micros(timedelta(seconds=300)) == 300_000_000
    assert to_micros("0 seconds") == 0


@pytest.mark.parametrize("text", ["5", "-1 second", "soon", ""])
def test_to_micros_rejects_invalid_durations(text):
    with pytest.raises(ValueError):
        to_micros(text)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        ts = col("ts")
        result = create_df(
            spark, [(new_york_dst_gap,), (before_epoch,), (EPOCH,)], "ts TIMESTAMP_NTZ"
        ).select(
            to_epoch(ts),
            from_epoch(to_epoch(ts, "1 millisecond"), "1 millisecond") == ts,
            from_instant(to_instant(ts)) == ts,
            period_end(ts, "1 day"),
            format_time(ts),
        )
        assert_rows(
            result,
            [
                (
                    1741487400,
                    True,
                    True,
                    datetime(2025, 3, 10),
                    "2025-03-09 02:30:00.0",
                ),
                (-1, True, True, EPOCH, "1969-12-31 23:59:59.5"),
                (0, True, True, datetime(1970, 1, 2), "1970-01-01 00:00:00.0"),
            ],
        )


@pytest.mark.parametrize(
    ("bits", "seed"), [(2**29, 61), (1000, 31), (2**48, 2**40 + 1)]
)
def test_bitmap_position_matches_reference_polynomial_hash(spark, bits, seed):
    def polynomial_hash(number: int) -> int:
        value = 0
        for character in str(number):
            value = (value * seed + ord(character)) % bits
        return value

    ids = [0, 7, -7, 10, -10, -9, 1000, 1234567, 2**53 + 1, 2**63 - 1, -(2**63)]
    result = create_df(spark, [(None,), *zip(ids)], "id BIGINT").select(
        "id", bitmap_position("id", bits, seed)
    )
    assert_rows(
        result, [(None, None), *[(number, polynomial_hash(number)) for number in ids]]
    )


def test_bitmap_hash_codegen_stays_well_below_8000_byte_jit_limit(spark, capsys):
    ids = spark.range(1).selectExpr("nullif(id, 5) AS id")
    ids.select(bitmap_position("id")).explain("codegen")
    assert int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1]) < 5000

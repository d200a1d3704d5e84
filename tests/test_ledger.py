"""The action log's day-first time text, against a strict Python reading."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emulsion.functions.logtime import format_log_time, parse_log_time

SHAPE = re.compile(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})")


def python_read(text):
    m = SHAPE.fullmatch(text) if text is not None else None
    if m is None:
        return None
    d, mo, y, h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def padded(n, width):
    return str(n).zfill(width)


# made-up log dates: plausible and impossible fields, one- and two-digit padding, and junk
date_text = st.one_of(
    st.builds(lambda d, m, y, h, mi, s, w: f"{padded(d, w)}/{padded(m, 2)}/{y} {padded(h, 2)}:{padded(mi, 2)}:{padded(s, 2)}",
              st.integers(0, 39), st.integers(0, 19), st.integers(1900, 2100), st.integers(0, 29),
              st.integers(0, 69), st.integers(0, 69), st.sampled_from([1, 2])),
    st.text(alphabet="0123456789/: -", max_size=22),
)


def test_reading_matches_a_strict_python_reading(spark):
    @settings(max_examples=4, deadline=None)
    @given(st.lists(date_text, min_size=50, max_size=200))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "date string")
        out = df.select(parse_log_time("date").alias("t"), format_log_time(parse_log_time("date")).alias("back"))
        rows = out.collect()
        assert [r["t"] for r in rows] == [python_read(t) for t in texts]
        for t, r in zip(texts, rows):
            if r["t"] is not None:
                assert r["back"] == t      # writing the time back gives the original text

    check()


def test_leap_days_and_late_rows(spark):
    df = spark.createDataFrame([("29/02/2024 23:59:59",), ("29/02/2023 00:00:00",), ("31/04/2024 10:00:00",)],
                               "date string")
    got = [r["t"] for r in df.select(parse_log_time("date").alias("t")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59), None, None]
    assert df.select(F.to_date(parse_log_time("date")).alias("d")).first()["d"] == dt.date(2024, 2, 29)

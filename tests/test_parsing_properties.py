"""The Spark-side parsers agree with plain Python parsing on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from queuecast.functions.parsing import lenient_decimal, lenient_integer, strict_date, strict_timestamp
from tests import feed_model

digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
stamp = st.builds(lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
                  st.sampled_from(["2024", "2025", "999", "20245"]), digits, digits, digits, digits, digits,
                  st.sampled_from([" ", "T", "  "]))
numbers = st.one_of(st.floats(allow_nan=True, allow_infinity=True).map(str),
                    st.integers(-10**12, 10**12).map(str),
                    st.text(alphabet="0123456789.,+- e", max_size=8))


@settings(max_examples=1, deadline=None)
@given(st.lists(stamp, min_size=200, max_size=200), st.lists(numbers, min_size=200, max_size=200))
def test_parsers_match_python(spark, stamps, texts):
    df = spark.createDataFrame([(a, b) for a, b in zip(stamps, texts)], "s string, n string")
    got = df.select("s", "n", strict_timestamp(F.col("s")).alias("ts"), strict_date(F.substring("s", 1, 10)).alias("d"),
                    lenient_decimal(F.col("n")).alias("x"), lenient_integer(F.col("n")).alias("i")).collect()
    for r in got:
        assert r.ts == feed_model.strict_ts(r.s), r.s
        assert r.d == feed_model.strict_date(r.s[:10]), r.s
        assert r.x == feed_model.lenient_float(r.n), r.n
        assert r.i == feed_model.lenient_int(r.n, 64), r.n


def test_impossible_times_are_rejected(spark):
    df = spark.createDataFrame([("2024-02-30 10:00:00",), ("2024-02-29 25:00:00",), ("2024-02-29 23:59:59",)], "s string")
    got = [r.t for r in df.select(strict_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [None, None, dt.datetime(2024, 2, 29, 23, 59, 59)]

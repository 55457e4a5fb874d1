"""Column functions on small hand-built rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from timelake.functions import (
    first_int,
    first_token,
    join_or_empty,
    join_or_null,
    leading_date,
    lenient_int,
    zip_level,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


DATES = [
    ("2024-03-31T23:30:00-03:00", dt.date(2024, 3, 31)),
    ("2024-03-31T02:30:00.123Z", dt.date(2024, 3, 31)),
    ("2024-03-31", dt.date(2024, 3, 31)),
    ("2024-3-5 10:00", dt.date(2024, 3, 5)),
    (" 2024-3-5 10:00", dt.date(2024, 3, 5)),
    ("2024-02-30T10:00:00-03:00", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("31/03/2024 10:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("2024-03-311", None),
    ("12024-03-01", None),
    ("2024-13-01", None),
]


def test_leading_date(spark, ansi):
    df = spark.createDataFrame(DATES, "text string, expected date")
    rows = df.select(leading_date("text").alias("got"), "expected").collect()
    assert [r["got"] for r in rows] == [r["expected"] for r in rows]


INTS = [
    ("10", 10), (" 11 ", 11), ("10.5", 10), ("10.0", 10), ("+10", 10), ("-3", -3),
    ("x", None), ("", None), (".5", None), ("10.", None), ("99999999999", None), (None, None), ("007", 7),
]


def test_lenient_int(spark, ansi):
    df = spark.createDataFrame(INTS, "text string, expected int")
    rows = df.select(lenient_int("text").alias("got"), "expected").collect()
    assert [r["got"] for r in rows] == [r["expected"] for r in rows]


def test_joins_tell_null_from_empty(spark, ansi):
    df = spark.createDataFrame(
        [(["a", None, "b, c"],), ([],), ([None, None],), (None,)], "xs array<string>")
    rows = df.select(join_or_empty("xs").alias("e"), join_or_null("xs").alias("n")).collect()
    assert [r["e"] for r in rows] == ["a, b, c", "", "", ""]
    assert [r["n"] for r in rows] == ["a, b, c", "", "", None]


def test_join_numbers_as_text(spark):
    df = spark.createDataFrame([([7, None, 8],)], "xs array<bigint>")
    assert df.select(join_or_empty("xs")).first()[0] == "7, 8"


def test_first_token_two_delimiters(spark, ansi):
    df = spark.createDataFrame(
        [(["ICD,BR", "ALT"],), (["ICD, BR"],), ([None, " icd"],), ([],), (None,)], "xs array<string>")
    rows = df.select(first_token("xs", ", ").alias("d"), first_token("xs", ",").alias("h")).collect()
    assert [r["d"] for r in rows] == ["ICD,BR", "ICD", " icd", "", None]
    assert [r["h"] for r in rows] == ["ICD", "ICD", " icd", "", None]


def test_first_int_of_list(spark, ansi):
    df = spark.createDataFrame([([None, " 11 ", "10"],), (["x", "10"],), ([],), (None,)], "xs array<string>")
    assert [r[0] for r in df.select(first_int("xs")).collect()] == [11, None, None, None]


def test_zip_level_keeps_positions(spark):
    schema = "xs array<struct<leaf: struct<code: string, title: string>>>"
    df = spark.createDataFrame([([{"leaf": {"code": "L1", "title": "T1"}}, None, {"leaf": None}],), ([],), (None,)],
                               schema)
    rows = df.select(zip_level("xs", "diagnosis", "leaf").alias("z")).collect()
    first = [tuple(e) for e in rows[0]["z"]]
    assert first == [("L1", "T1"), (None, None), (None, None)]
    assert rows[1]["z"] == [] and rows[2]["z"] is None
    assert rows[0]["z"][0].asDict() == {"diagnosis_leaf_code": "L1", "diagnosis_leaf_title": "T1"}


def test_functions_plan_has_no_python(spark):
    df = spark.createDataFrame(DATES, "text string, expected date").select(leading_date("text"), F.col("text"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def python_leading_date(text):
    import re

    if text is None:
        return None
    m = re.match(r"^ *(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_lenient_int(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d+)?\s*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


DATE_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789-T:/Zn", max_size=22),
    st.builds(lambda y, m, d, tail: f"{y}-{m}-{d}{tail}", st.integers(1990, 2030), st.integers(0, 13),
              st.integers(0, 32), st.sampled_from(["", "T10:00:00-03:00", " 10:00", "7", ".5Z"])),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=30))
def test_leading_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(leading_date("text")).collect()]
    assert got == [python_leading_date(t) for t in texts]


INT_TEXT = st.one_of(st.none(), st.text(alphabet=" +-.0123456789x\t", max_size=14))


@settings(max_examples=25, deadline=None)
@given(st.lists(INT_TEXT, min_size=1, max_size=30))
def test_lenient_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(lenient_int("text")).collect()]
    assert got == [python_lenient_int(t) for t in texts]


def test_utc_day_ignores_session_time_zone(spark):
    from timelake.functions import utc_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT TIMESTAMP '2024-03-31 23:30:00-03:00' AS ts")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2024, 4, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_zip_fields_agrees_with_zip_level(spark, small_dir):
    from timelake.functions import pluck, zip_fields
    from timelake.jobs import timeline

    d = F.col("event").getField("diagnosis")
    events = timeline.timeline_events(spark, small_dir)
    by_fields = events.select(zip_fields(diagnosis_leaf_code=pluck(d, "leaf", "code"),
                                         diagnosis_leaf_title=pluck(d, "leaf", "title")).alias("z"))
    by_level = events.select(zip_level(d, "diagnosis", "leaf").alias("z"))
    assert by_fields.dtypes == by_level.dtypes
    assert [r["z"] for r in by_fields.collect()] == [r["z"] for r in by_level.collect()]

"""Edge cases on small frames built in the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidings.functions.calendar import business_day, window_filter
from tidings.functions.labels import event_polarity, listing_type_resolve
from tidings.operators.clauses import split_clauses
from tidings.plans.companies import current_status, rank_status_records
from tidings.sources.landed import LANDING_COLUMNS, parse_landed, read_landing, write_landing_day

SCORES = "company_id string, status string, pub_date string, score string"


def test_ranking_order(spark):
    rows = [("c", "存续", "2020-01-01", "1"), ("c", "注销", "2021-01-01", "1"),
            ("c", None, "2022-01-01", "1"), ("c", "存续（在营）", None, "1")]
    ranked = {r.pub_date: r.rk for r in rank_status_records(spark.createDataFrame(rows, SCORES)).collect()}
    assert ranked == {"2020-01-01": 1, "2021-01-01": 4, "2022-01-01": 3, None: 2}


def test_current_status_null_company_is_one_company(spark):
    rows = [(None, "存续", "2020-01-01", "5"), (None, "存续", "2021-01-01", "4"), ("x", None, None, None)]
    got = {r.company_id: r.pub_date for r in current_status(spark.createDataFrame(rows, SCORES)).collect()}
    assert got == {None: "2021-01-01", "x": None}


def test_ranking_text_dates_compare_by_code_point(spark):
    rows = [("c", "存续", "2020/5/1", "1"), ("c", "存续", "2020-12-01", "1")]
    top = current_status(spark.createDataFrame(rows, SCORES)).first()
    assert top.pub_date == "2020/5/1"


def test_business_day_and_window(spark):
    times = [dt.datetime(2024, 1, 29, 16, 19, 59), dt.datetime(2024, 1, 29, 16, 20, 0),
             dt.datetime(2024, 1, 30, 16, 19, 59), dt.datetime(2024, 1, 30, 16, 20, 0), None]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = df.select(business_day("ts").alias("d"), window_filter("ts", "2024-01-30").alias("w")).collect()
    assert [r.d for r in got] == ["20240129", "20240130", "20240130", "20240131", None]
    assert [r.w for r in got] == [False, True, True, False, None]


def test_consecutive_windows_neither_overlap_nor_gap(spark):
    start = dt.datetime(2024, 3, 10, 16, 20, 0)
    minutes = spark.range(0, 4 * 24 * 60).select(
        (F.lit(start).cast("timestamp_ntz")
         + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id").cast("int"))).alias("ts"))
    days = ["2024-03-11", "2024-03-12", "2024-03-13", "2024-03-14"]
    hits = minutes.select(sum(window_filter("ts", d).cast("int") for d in days).alias("n"))
    assert {r.n for r in hits.collect()} == {1}


def _landed(spark, rows):
    """Lines from tuples of the eleven landing fields (None becomes \\N)."""
    lines = ["\x01".join("\\N" if v is None else str(v) for v in r) for r in rows]
    return spark.createDataFrame([("20240101", line) for line in lines], "dt string, line string")


def test_listing_type_resolve_no_match_uses_news_type(spark):
    df = spark.createDataFrame([(None, 5), (None, None)], "tags array<string>, news_type int")
    assert [r[0] for r in df.select(listing_type_resolve("tags", "news_type")).collect()] == ["A股上市公司", ""]


def test_landing_round_trip(spark, scratch):
    root = os.path.join(scratch, "landing-rt")
    # made-up rows for the test, with an empty string, NULLs and a line break
    row = {c: None for c in LANDING_COLUMNS}
    row.update(id=7, stock_name="", event_subject="a\nb", subject_id='q"uote', news_type=5)
    df = spark.createDataFrame([row], ", ".join(
        f"{c} {'bigint' if c == 'id' else 'int' if c == 'news_type' else 'string'}" for c in LANDING_COLUMNS))
    write_landing_day(df, root, "20240101")
    back = parse_landed(read_landing(spark, root, "20240101")).first()
    assert back.stock_name == "" and back.event_object is None
    assert back.event_subject == "ab" and back.subject_id == 'q"uote' and back.id == 7 and back.news_type == 5


def test_strict_integer_fields(spark):
    lines = spark.createDataFrame([("d", "5.0\x01a\x01b\x01c\x01X-1"), ("d", "-12\x01\\N")], "dt string, line string")
    got = parse_landed(lines).select("id", "stock_name", "news_type", "search_id").collect()
    assert (got[0].id, got[0].news_type, got[0].search_id) == (None, None, None)
    assert (got[1].id, got[1].stock_name) == (-12, None)


def test_clause_split_keeps_empty_fragments(spark):
    df = spark.createDataFrame([(1, "a，b。"), (2, "")], "doc_id long, line string")
    got = sorted((r.doc_id, r.pos, r.clause) for r in split_clauses(df, "line", keep=("doc_id",)).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, ""), (2, 0, "")]


def test_polarity_whole_value_match(spark):
    df = spark.createDataFrame([("企业盈利",), ("企业亏损",), ("产品销售",), ("股权",), ("企业盈利 ",), (None,)], "t string")
    assert [r[0] for r in df.select(event_polarity("t")).collect()] == ["利好", "利空", "中性", "", "", ""]

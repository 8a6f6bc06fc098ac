"""Column functions on small made-up values."""

from __future__ import annotations

from tidings.functions.text import fold_company_name, norm_company_name, strict_int, strict_long, url_host


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_url_host(spark):
    values = ["https://News.Example.COM/a/b", " http://x.org ", "ftp://h:21/p", "no-scheme/path", "", "a://b://c/d"]
    assert _apply(spark, url_host, values) == ["news.example.com", "x.org", "h:21", "", "", "b:"]


def test_strict_integers(spark):
    values = ["12", "-3", "+4", " 5", "5.0", "", "99999999999999999999", "2147483648", None]
    assert _apply(spark, strict_long, values) == [12, -3, None, None, None, None, None, 2147483648, None]
    assert _apply(spark, strict_int, values) == [12, -3, None, None, None, None, None, None, None]


def test_name_normalisations(spark):
    # made-up company names with spacing and width variants
    values = [" 甲乙(丙)有限公司　", "甲乙（丙）有限公司", "ＡＢＣ 公司", "abc公司"]
    assert _apply(spark, norm_company_name, values) == ["甲乙（丙）有限公司", "甲乙（丙）有限公司", "ＡＢＣ 公司", "abc公司"]
    assert _apply(spark, fold_company_name, values) == ["甲乙(丙)有限公司", "甲乙(丙)有限公司", "abc公司", "abc公司"]

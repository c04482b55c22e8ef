"""Column rules on odd inputs: white space, numbers, times, emails and logins."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockroom.functions.numbers import parse_id, parse_quantity
from stockroom.functions.text import char_len, trim_ws
from stockroom.functions.times import parse_scheduled
from stockroom.operators.fields import EMAIL_PATTERN, LOGIN_PATTERN


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_trim_strips_every_kind_of_white_space(spark):
    values = [" a ", "\ta b\n", "\u00a0\u2003x\u3000", "\ufeffy\u2028", "a\n", "  ", None,
              "in  ner"]
    assert _eval(spark, values, trim_ws) == ["a", "a b", "x", "y", "a", "", None, "in  ner"]


def test_lengths_count_code_points(spark):
    assert _eval(spark, ["é", "👍🏽", None, " a"], char_len) == [1, 2, 0, 2]


@pytest.mark.parametrize("text,expected", [
    ("1", 1), (" 42 ", 42), ("007", 7), ("0", None), ("-3", None), ("3.5", None),
    ("", None), ("abc", None), ("+4", None), ("99999999999999999999", None), (None, None),
    ("\u00a012\u3000", 12),
])
def test_parse_id(spark, text, expected):
    assert _eval(spark, [text], parse_id) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("5", D("5.00")), (" -2.5 ", D("-2.50")), ("+1.25", D("1.25")), ("", D("0.00")),
    ("1.234", None), ("1e3", None), ("1,5", None), ("abc", None), (".5", None), ("5.", None),
    (None, None), ("1234567890123", None),
])
def test_parse_quantity(spark, text, expected):
    assert _eval(spark, [text], parse_quantity) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("2025-03-11", dt.datetime(2025, 3, 11)),
    ("2025-07-26T10:16:37Z", dt.datetime(2025, 7, 26, 10, 16, 37)),
    ("2025-07-26 10:16:37", dt.datetime(2025, 7, 26, 10, 16, 37)),
    ("2025-02-30", None), ("next week", None), ("", None), (None, None),
    ("2025-07-26T10:16", None),
])
def test_parse_scheduled(spark, text, expected):
    assert _eval(spark, [text], parse_scheduled) == [expected]


@pytest.mark.parametrize("email,ok", [
    ("a.b@corp.example", True), ("x@y.z", True), (" a@b.c", False), ("a@b", False),
    ("a@@b.c", False), ("@b.c", False), ("a@b..c", False), ("a b@c.d", False),
    ("a@b.c\n", False), ("A@B.CO", True),
])
def test_email_shape(spark, email, ok):
    assert _eval(spark, [email], lambda c: c.rlike(EMAIL_PATTERN)) == [ok]


@pytest.mark.parametrize("login,ok", [
    ("abc_12", True), ("abcdefghijkl", True), ("abcde", False), ("abcdefghijklm", False),
    ("abc-12", False), ("abc 12", False), ("ábcdef", False),
])
def test_login_shape(spark, login, ok):
    assert _eval(spark, [login], lambda c: c.rlike(LOGIN_PATTERN)) == [ok]

"""Generated inputs: Spark column rules against plain-Python statements of the same rules."""

import datetime as dt
import decimal
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from verdant.functions.literals import strict_date, strict_decimal
from verdant.functions.text import leading_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def python_yield(text):
    if text is None:
        return None
    token = re.split("[,;_]", text)[0].strip(" \t")
    if not NUMBER.fullmatch(token):
        return None
    value = float(token)
    return value if math.isfinite(value) else None


def python_decimal(text):
    m = re.fullmatch(r"\s*([+-]?)([0-9]+)(\.([0-9]+))?\s*", text or "")
    if text is None or not m:
        return None
    value = decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    return value if abs(value) < 10 ** 8 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


yield_texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.eE+-,;_ \tLnaf", max_size=12)),
                       min_size=1, max_size=60)
decimal_texts = st.lists(st.from_regex(r"\A ?[+-]?[0-9]{1,10}(\.[0-9]{1,5})? ?\Z").filter(bool)
                         | st.text(alphabet="0123456789., -", max_size=10), min_size=1, max_size=60)
date_texts = st.lists(st.from_regex(r"\A[0-9]{4}-[0-1][0-9]-[0-3][0-9]\Z") | st.text(max_size=10),
                      min_size=1, max_size=60)


@SETTINGS
@given(texts=yield_texts)
def test_yield_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(leading_number(F.col("t"))).collect()]
    assert got == [python_yield(t) for t in texts]


@SETTINGS
@given(texts=decimal_texts)
def test_decimal_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_decimal(F.col("t"))).collect()]
    assert got == [python_decimal(t) for t in texts]


@SETTINGS
@given(texts=date_texts)
def test_date_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_date(F.col("t"))).collect()]
    assert got == [python_date(t) for t in texts]

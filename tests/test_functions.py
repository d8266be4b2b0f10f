"""Column expressions: dates, text, hashing, formatting, arrears."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saldo.functions.dates import payment_date, utc_date
from saldo.functions.formatting import format_money, format_percent
from saldo.functions.hashing import salted_hash
from saldo.functions.text import is_blank, strip_ws
from saldo.operators.receivables import days_overdue


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text,day",
    [
        ("2024-05-06", dt.date(2024, 5, 6)),
        ("2024-05-06 13:45:00", dt.date(2024, 5, 6)),
        ("06/05/2024", None),
        ("n/a", None),
        ("", None),
        ("2024-02-30", None),
        (None, None),
    ],
)
def test_payment_date(spark, text, day):
    assert _one(spark, payment_date(F.lit(text).cast("string"))) == day


def test_strip_and_blank_cover_tabs(spark):
    assert _one(spark, strip_ws(F.lit("\t E1 \t"))) == "E1"
    assert _one(spark, is_blank(F.lit(" \t "))) is True
    assert _one(spark, is_blank(F.lit(None).cast("string"))) is True
    assert _one(spark, is_blank(F.lit("x"))) is False


@pytest.mark.parametrize(
    "value,digest",
    [
        ("00000042", "a6f8e5a9f0ba72fc9134024c"),
        ("Ana Núñez", "c5f09c48aff96af1d86584c9"),
        ("PF1", "edaca69857e4e631550606f0"),
        ("", "081bfa77b7bf0f127a45fda5"),
    ],
)
def test_salted_hash_vectors(spark, value, digest):
    # The salt is a made-up test value.
    assert _one(spark, salted_hash(F.lit(value), "test-salt")) == digest


def test_empty_salt_is_refused(spark):
    with pytest.raises(ValueError, match="salt"):
        salted_hash(F.lit("x"), "")


def test_formatting(spark):
    assert _one(spark, format_money(F.lit(Decimal("1234567.8")).cast("decimal(18,2)"))) == "1,234,567.80"
    assert _one(spark, format_money(F.lit(Decimal("0")).cast("decimal(18,2)"))) == "0.00"
    assert _one(spark, format_percent(F.lit(0.456))) == "45.6%"
    assert _one(spark, format_percent(F.lit(1.2))) == "120.0%"


def test_days_overdue(spark):
    as_of = dt.date(2025, 1, 10)
    got = [
        _one(spark, days_overdue(F.lit(d).cast("date"), as_of))
        for d in (dt.date(2025, 1, 1), dt.date(2025, 2, 1), None)
    ]
    assert got == [9, 0, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        ts = F.lit(dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc))
        assert _one(spark, utc_date(ts)) == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Lenient date handling for hand-keyed sheets and exports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.text import col_of

# An ISO day, optionally followed by one space and a clock time.
_ISO_DAY_WITH_TIME = r"^\d{4}-\d{2}-\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?\z"
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"


def payment_date(c: Column | str) -> Column:
    """Date of a payment-sheet ``fecha_pago`` text.

    ``yyyy-MM-dd``, optionally followed by a space and a time, gives that day;
    any other text (``n/a``, empty, ``dd/MM/yyyy``) or an impossible day gives NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(_ISO_DAY_WITH_TIME), F.substring(c, 1, 10).try_cast("date"))


def iso_date(c: Column | str) -> Column:
    """Date of a strict ``yyyy-MM-dd`` text; anything else gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(_ISO_DAY), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar day in UTC of an instant, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col_of(d), "month")


def today_utc() -> _dt.date:
    """Today's date in UTC, used when no as-of date is given."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Normalise a date parameter; ``None`` means today in UTC."""
    if value is None:
        return today_utc()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))

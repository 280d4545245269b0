"""Date and time expressions that do not depend on the session time zone.

* ``parse_utc`` turns a feed's date text into a UTC instant.  Accepted forms are
  ``YYYY-MM-DD`` (midnight UTC) and ``YYYY-MM-DD HH:MM:SS`` with a space or ``T``, an
  optional fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset; text without a
  zone is UTC.  Anything else, and impossible dates such as 2026-02-30, is a parse failure.
* ``trading_day`` maps an instant to the date it trades on: the UTC date of the instant
  plus 12 hours, which sends exchange-local midnight (New York 05:00Z, Tokyo 15:00Z of
  the day before, or 00:00Z) to its own local date for offsets within 12 hours.
* ``utc_year`` / ``utc_month`` give the lake's partition strings from the UTC instant.

All of them are built from arithmetic on epoch microseconds or from casts of text that
carries an explicit offset, so the session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HALF_DAY_MICROS = 43_200_000_000

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """UTC instant denoted by ``text``; null when the text is null or not a valid date."""
    t = _col(text)
    with_zone = (
        F.when(t.rlike(DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(DATE_TIME + r"\z"), F.concat(t, F.lit("Z")))
        .when(t.rlike(DATE_TIME + ZONE), t)
    )
    return with_zone.try_cast("timestamp")


def parse_failed(text) -> Column:
    """True when ``text`` is present but is not a date ``parse_utc`` accepts."""
    t = _col(text)
    return t.isNotNull() & parse_utc(t).isNull()


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (floor division, so pre-1970 works)."""
    m = F.unix_micros(_col(ts))
    return F.floor(m / F.lit(float(DAY_MICROS))).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts))


def trading_day(ts) -> Column:
    """The date an instant trades on: UTC date of ``ts`` + 12 h."""
    m = F.unix_micros(_col(ts)) + F.lit(HALF_DAY_MICROS)
    return F.date_from_unix_date(F.floor(m / F.lit(float(DAY_MICROS))).cast("int"))


def utc_year(ts) -> Column:
    """Four-digit UTC year of ``ts`` as text, the lake's ``year`` partition string."""
    return F.lpad(F.year(utc_date(ts)).cast("string"), 4, "0")


def utc_month(ts) -> Column:
    """Two-digit UTC month of ``ts`` as text (``01`` to ``12``), the ``month`` partition string."""
    return F.lpad(F.month(utc_date(ts)).cast("string"), 2, "0")


def utc_month_label(ts) -> Column:
    """``YYYY-MM`` of the UTC instant ``ts``."""
    return F.concat(utc_year(ts), F.lit("-"), utc_month(ts))


def date_month_label(day) -> Column:
    """``YYYY-MM`` of a date."""
    d = _col(day)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))

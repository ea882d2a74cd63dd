"""Date cleaning rules.

Dates are only accepted in the exact ISO form ``YYYY-MM-DD``; anything else, impossible calendar
dates and dates after the run's as-of day become NULL. The as-of day is a parameter, fixed once
per run, so a rerun on another day gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: dt.date | str) -> Column:
    """The as-of day as a date literal."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return F.lit(day)


def parse_iso_date(c: Column | str) -> Column:
    """Exact ``YYYY-MM-DD`` text naming a real calendar date (year 1 or later), else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE) & ~c.startswith("0000"), F.try_to_date(c, "yyyy-MM-dd"))


def clean_date(c: Column | str, as_of: dt.date | str) -> Column:
    """``parse_iso_date`` limited to days not after ``as_of``."""
    d = parse_iso_date(c)
    return F.when(d <= as_of_literal(as_of), d)


def year_month(c: Column | str) -> Column:
    """A date's year and month as ``YYYY-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")

"""Strict day-first order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order date text: one- or two-digit day and month, four-digit year, '/' between.
DAY_FIRST_SHAPE = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first_date(text: Column | str) -> Column:
    """Read ``d/M/yyyy`` text as a date; any other shape or an impossible date gives NULL.

    ``01/02/2021`` and ``1/2/2021`` are both 1 February 2021. ISO dates, two-digit years,
    padding, the empty string and dates such as 31/2/2020 give NULL instead of an error. The
    parts are put in ISO order and cast, which takes less time than parsing by a pattern and
    does not depend on the session's time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    day, month = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    iso = F.concat_ws("-", F.substring(c, -4, 4), month, day)
    return F.when(c.rlike(DAY_FIRST_SHAPE), iso.try_cast("date"))


def order_year(text: Column | str) -> Column:
    """Calendar year of a day-first date text, NULL when the text is not a valid date."""
    return F.year(parse_day_first_date(text))

"""Column functions for date and timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def leading_date(text: Column) -> Column:
    """DATE written at the start of the text (yyyy-mm-dd); other text or an impossible day gives null."""
    return F.try_to_date(F.regexp_extract(text, _LEADING_DATE, 1), "yyyy-MM-dd")


def leading_date_strict(text: Column, missing=("NA", "")) -> Column:
    """As :func:`leading_date`, but a non-missing text that holds no date raises an error.

    ``missing`` markers and null give null. The job stops rather than silently
    turning unreadable timestamps into gaps.
    """
    parsed = leading_date(text)
    is_missing = text.isNull() | text.isin(list(missing))
    return (F.when(is_missing, F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("not a date: "), text)).cast("date")))


def instant(text: Column) -> Column:
    """The instant a timestamp text names, offset applied; text without an offset is read as UTC.

    A date alone is its midnight. Unparseable text, 'NA' and '' give null. The result
    does not depend on the session time zone.
    """
    has_zone = text.rlike(r":.*([+-][0-9]{2}(:?[0-9]{2})?|Z)$")
    zoned = (F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.concat(text, F.lit(" 00:00:00+00:00")))
             .when(has_zone, text).otherwise(F.concat(text, F.lit("+00:00"))))
    return zoned.try_cast("timestamp")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")

"""Parse dates and numbers from answer text. All functions are independent of the session time zone."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from formwide.functions.text import is_blank

FIRST_GREGORIAN_YEAR = 1583

# Represents every number accepted by :func:`parse_number` without loss of precision.
NUMBER_TYPE = "decimal(30,15)"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date, returning null if invalid. Without ``date_format``, only complete ISO dates are accepted."""
    text = F.trim(text)
    if date_format is not None:
        return F.try_to_date(text, date_format)
    is_well_formed = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (
        text >= str(FIRST_GREGORIAN_YEAR)
    )
    return F.when(is_well_formed, text.try_cast("date"))


def date_status(text: Column, date_format: str | None = None) -> Column:
    """Classify a date string as ``blank``, ``valid`` or ``invalid`` to distinguish missing from malformed dates."""
    is_parseable = parse_date(text, date_format).isNotNull()
    return (
        F.when(is_blank(text), "blank").when(is_parseable, "valid").otherwise("invalid")
    )


def format_date9(date_col: Column) -> Column:
    """Format a date in the statistics package's nine-character format, e.g. ``07-MAR-20``."""
    return F.upper(F.date_format(date_col, "dd-MMM-yy"))


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number with a period or comma as the decimal separator, returning null if invalid."""
    text = F.trim(text)
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast(NUMBER_TYPE)
    return F.when(text.rlike(r"\A-?[0-9]{1,15}(?:[.,][0-9]{1,15})?\z"), number)


def parse_measurement(text: Column, missing_codes: Collection[float]) -> Column:
    """Parse a number as a double, returning null if it is invalid or one of the ``missing_codes``."""
    value = parse_number(text).cast("double")
    return F.when(~value.isin(list(missing_codes)), value)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def period_number(timestamp: Column, start_dates: Sequence[date]) -> Column:
    """Count the ``start_dates`` on or before the timestamp's UTC date. A null timestamp returns 0."""
    return sum(
        (
            F.when(timestamp >= utc_midnight(start), 1).otherwise(0)
            for start in start_dates
        ),
        F.lit(0),
    )

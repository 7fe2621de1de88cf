"""Date parsing and calendar columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text) -> Column:
    """Strict ``yyyy-MM-dd`` text -> date; anything else (incl. 2021-02-30) -> null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_date_prefix(text) -> Column:
    """The first ten characters of a date or ISO timestamp text, as a date."""
    return parse_iso_date(F.substring(F.trim(_col(text)), 1, 10))


def date_of_epoch_seconds(seconds) -> Column:
    """UTC calendar date of an epoch-seconds value (no session time zone involved)."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).try_cast("int"))


def season_of_date(d) -> Column:
    """Season label of a date: its year, plus one from August on."""
    d = _col(d)
    return (F.year(d) + (F.month(d) >= 8).cast("int")).cast("int")


def calendar_columns(d) -> dict[str, Column]:
    """Calendar year (not ISO), month and ISO-8601 week of a date column."""
    d = _col(d)
    return {
        "CATEGORY_YEAR": F.year(d).cast("int"),
        "CATEGORY_MONTH": F.month(d).cast("int"),
        "CATEGORY_ISO_WEEK": F.weekofyear(d).cast("int"),
    }


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def localize_utc_text(text, zone: str) -> dict[str, Column]:
    """UTC start text (``2024-03-10T03:30:00Z``) -> local date and ISO text with offset.

    The instant is parsed with its zone designator (text without one is read
    as UTC). The local wall clock is derived arithmetically from
    ``from_utc_timestamp`` so the result does not depend on the session time
    zone. Unparseable text gives nulls.
    """
    t = F.trim(_col(text))
    zoned = F.when(t.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    instant = F.try_to_timestamp(zoned)
    utc_secs = F.floor(F.unix_micros(instant) / F.lit(1_000_000))
    local_secs = F.floor(F.unix_micros(F.from_utc_timestamp(instant, zone)) / F.lit(1_000_000))
    offset = (local_secs - utc_secs).cast("long")
    day = F.floor(local_secs / F.lit(86400))
    sod = local_secs - day * F.lit(86400)
    local_date = F.date_from_unix_date(day.try_cast("int"))
    clock = F.concat_ws(":", _two(F.floor(sod / 3600)), _two(F.floor((sod % 3600) / 60)), _two(sod % 60))
    off_abs = F.abs(offset)
    off_text = F.concat(F.when(offset < 0, F.lit("-")).otherwise(F.lit("+")),
                        _two(F.floor(off_abs / 3600)), F.lit(":"), _two(F.floor((off_abs % 3600) / 60)))
    iso = F.concat(local_date.cast("string"), F.lit("T"), clock, off_text)
    return {
        "local_date": F.when(instant.isNotNull(), local_date),
        "local_iso": F.when(instant.isNotNull(), iso),
    }

"""Text expressions.

Spark's ``trim`` removes only U+0020 (tabs, newlines and no-break spaces stay), which is exactly the
padding rule of the jobs, so every "trim" here is Spark's ``trim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def lower_trim(c: ColumnOrName) -> Column:
    return F.lower(F.trim(_col(c)))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or empty once cast to text and trimmed of U+0020.

    Never NULL itself, so filtering on it and on its negation splits a table without loss.
    """
    col = _col(c)
    return col.isNull() | (F.trim(col.cast("string")) == F.lit(""))


def normalize_email_value(c: ColumnOrName) -> Column:
    """Trim and lower-case; the format is not validated here."""
    return F.lower(F.trim(_col(c)))


def digits_only(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def normalize_phone(c: ColumnOrName) -> Column:
    """Digits of a phone number, dropping a leading country code 91 from 12 digits. NULL stays NULL."""
    d = digits_only(c)
    return F.when((F.length(d) == 12) & d.startswith("91"), F.substring(d, 3, 10)).otherwise(d)


_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_decimal(c: ColumnOrName, precision: int = 14, scale: int = 2, allow_negative: bool = True) -> Column:
    """Read money text: U+0020 padding and every comma removed, then digits with an optional fraction.

    Anything else (``N/A``, ``NA``, empty, NULL) gives NULL; values that do not fit give NULL too.
    """
    cleaned = F.regexp_replace(F.trim(_col(c)), ",", "")
    pattern = _DECIMAL_TEXT if allow_negative else _DECIMAL_TEXT.replace("-?", "")
    return F.when(cleaned.rlike(pattern), cleaned.try_cast(f"decimal({precision},{scale})"))

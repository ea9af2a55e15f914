"""Column expressions shared by the operators: all are Spark built-ins, evaluated in the JVM."""

from sluice.functions.text import (
    digits_only, is_blank, lower_trim, normalize_email_value, normalize_phone, parse_decimal, trim_spaces,
)
from sluice.functions.time import parse_timestamp
from sluice.functions.values import (
    BOOLEAN_WORDS, GENDER_VALUES, ORDER_STATUS_VALUES, map_values, parse_boolean_word,
)

__all__ = [
    "BOOLEAN_WORDS", "GENDER_VALUES", "ORDER_STATUS_VALUES", "digits_only", "is_blank", "lower_trim", "map_values",
    "normalize_email_value", "normalize_phone", "parse_boolean_word", "parse_decimal", "parse_timestamp",
    "trim_spaces",
]

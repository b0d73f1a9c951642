"""Strict parsers for manually entered numbers and dates. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, substring, translate, trim, when

# Spark's casts also accept 'NaN', '1.5d' or a bare year, so text must match these first.
_DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"
)
# Machine-generated timestamps: the time may be hour-only, or include fractional seconds and a UTC offset.
FULL_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d++)?)?)?"
    r"(?:Z| ?[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?)?\z"
)


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < float("inf"), number)


def has_text(text: Column) -> Column:
    """Return whether ``text`` contains any non-space character; false for null."""
    return text.isNotNull() & (trim(text) != "")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent; return null otherwise."""
    trimmed = trim(text)
    # This runs on every logger row, where a regex would cost several times as much as the cast. Any non-decimal
    # input the cast accepts starts or ends with a letter or a control character, or is hexadecimal.
    has_valid_start = (trimmed >= "+") & (trimmed < ":")
    has_valid_end = substring(trimmed, -1, 1).between(".", "9")
    is_decimal = (
        has_valid_start & has_valid_end & ~text.contains("x") & ~text.contains("X")
    )
    # Modulo infinity turns an overflow into NaN and leaves finite values unchanged, which avoids a second cast.
    return when(is_decimal, nanvl(trimmed.try_cast("double") % float("inf"), lit(None)))


def parse_locale_number(text: Column) -> Column:
    """Parse a number with dots as thousands separators and a decimal comma, such as ``2.300,45``."""
    normalized = translate(trim(text), ",.", ".")
    return when(
        normalized.rlike(_DECIMAL_PATTERN),
        finite_or_null(normalized.try_cast("double")),
    )


def parse_day(text: Column, pattern: str = _ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring an optional time allowed by ``pattern`` (``HH:mm[:ss]`` by default)."""
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), substring(trimmed, 1, 10).try_cast("date"))

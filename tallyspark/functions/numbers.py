"""Amount parsing and euro rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  Thousands separators, spaces,
# currency signs, suffixes such as '12.5d' and a line break at the end do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return c.rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column) -> Column:
    """The number a plain decimal text denotes, else null; '-0' gives 0."""
    v = F.when(is_decimal_text(c), c.try_cast("double"))
    return F.when(v == 0, F.lit(0.0)).otherwise(v)


def euro_text(c: Column, separators: str = "en") -> Column:
    """'€ ' plus the amount rounded half away from zero to cents, with a
    comma every three integer digits: 1234567.125 -> '€ 1,234,567.13',
    -5 -> '€ -5.00'.  separators="nl" swaps the marks as in Dutch
    notation: '€ 1.234.567,13'."""
    text = F.format_number(F.round(c, 2), 2)
    if separators == "nl":
        text = F.translate(text, ",.", ".,")
    elif separators != "en":
        raise ValueError(f"unknown separators {separators!r}")
    return F.concat(F.lit("€ "), text)

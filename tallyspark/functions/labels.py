"""Label predicates and the series-label split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A country label holds two capitals A-Z in a row with no letter (any
# script), digit or underscore on either side.  The search is unanchored and
# case-sensitive; the whole label is the grouping key, not the match.
COUNTRY_PATTERN = r"(^|[^\p{L}\p{N}_])[A-Z]{2}($|[^\p{L}\p{N}_])"

# Delimiter between segment and period in a series label: space, hyphen, space.
LABEL_DELIMITER = " - "

MARKET_TEXT = "Market"


def is_country_label(c: Column, pattern: str = COUNTRY_PATTERN) -> Column:
    """True when the text reads as a country label; null text is not one."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def mentions_market(c: Column, text: str = MARKET_TEXT) -> Column:
    """True when the type contains `text` (case-sensitive substring), null
    for a null type; as a plain substring test it reaches the Parquet scan
    as a pushed filter."""
    return c.contains(text)


def split_label(c: Column, delimiter: str = LABEL_DELIMITER) -> tuple[Column, Column, Column]:
    """Split a series label at every delimiter, ' - ' by default.

    Returns (segment, period, parts): segment is the text before the first
    delimiter (the whole label when there is none), period the text between
    the first and the second delimiter (null when there is no delimiter) and
    parts the number of pieces.  A null label gives nulls.
    """
    pieces = F.split(c, rf"\Q{delimiter}\E", -1)
    return F.get(pieces, 0), F.get(pieces, 1), F.size(pieces)


def canonical_label(c: Column) -> Column:
    """The label without surrounding white space and with its case folded: ` Straße ` and `STRASSE` give `strasse`.

    Upper case first spells out letters such as `ß`; `ẞ`, the dotless `ı` and
    the final `ς` need their own rule.  Cherokee letters come out in lower case.
    """
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    upper = F.translate(F.upper(F.translate(trimmed, "ẞı", "ß\ue000")), "Σ", "σ")
    return F.translate(F.lower(upper), "\ue000", "ı")

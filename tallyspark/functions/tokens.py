"""Missing-value tokens of exported sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in an exported sheet, compared exactly
# (no trimming, no case folding).  An empty cell is missing as well.
NULL_TOKENS = (
    "NA",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
)


def null_if_token(c: Column) -> Column:
    """The cell text, or null when it is empty or one of the missing tokens."""
    return F.when((c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)

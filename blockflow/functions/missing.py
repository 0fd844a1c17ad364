"""Missing-value handling for vendor files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers found in CSV files exported from spreadsheets and dataframe libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing(text: Column) -> Column:
    """Check whether the string is null or one of ``MISSING_TOKENS``."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def text_or_null(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)

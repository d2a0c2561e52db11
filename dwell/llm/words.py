"""Words as the document operators count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

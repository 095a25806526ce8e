"""Column expressions for words and lines, shared by the corpus operators.

Words are runs of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  NULL text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order, repeats included."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.lit(None)).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

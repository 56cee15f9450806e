"""Column helpers shared by the text operators.

Words are the longest runs without a space or one of the control characters tab to carriage
return.  Rows are told apart by a 64-bit hash of the columns that an operator reads, so repeated
rows share one decision and a null in any column does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[ \t-\r]+"
WORD = r"[^ \t-\r]"


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def count_words(text: Column) -> Column:
    """The number of words, without making an array of them: each word and the gaps around it become one letter."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]*+[^ \t-\r]++[ \t-\r]*+", "x")
    return F.length(F.regexp_replace(marks, GAP, "")).cast("long")  # gaps alone are left of a text without words


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def meet(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """A join of two tables that both grow with the corpus.

    Ids and roots take little room in Parquet and many times as much in memory.  By the size of the files Spark would take
    such a table for a small one and gather it in the driver, so the join is always made by a shuffle.
    """
    return left.join(right.hint("merge"), on, how)


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row packed into ``doc``, beside ``row_key``, so that no column name can clash."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64(*[docs[c] for c in columns]).alias("row_key"))


def without(docs: DataFrame, rejected: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``docs`` whose key over ``columns`` is not among ``rejected``'s ``row_key``."""
    return with_key(docs, *columns).join(rejected.select("row_key"), "row_key", "left_anti").select("doc.*")

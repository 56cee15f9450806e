"""Rendering sorted code arrays and per-code breakdowns as '/'-joined text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_codes(codes: str | Column) -> Column:
    """``[1.00, 2.12, 15.00]`` as ``'1.00/2.12/15.00'`` (the array is already sorted)."""
    column = F.col(codes) if isinstance(codes, str) else codes
    return F.array_join(F.transform(column, lambda c: c.cast("decimal(16,2)").cast("string")), "/")


def join_items(items: Column, render) -> Column:
    """Render each array item to text and join with '/'.

    NULL items are skipped together with their separator, and a list whose
    items are all NULL is NULL rather than empty.
    """
    return F.nullif(F.array_join(F.transform(items, render), "/"), F.lit(""))

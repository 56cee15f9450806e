"""Refined feature codes.

Four raw feature types are refined by a subtype column into a code with two
decimals (card purchases online and offline, transfer directions, ...).
Everything else keeps its raw type as the code, so ``14`` becomes ``14.00``.
Rules are data: callers may pass their own list.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixlens.schemas import CODE


@dataclass(frozen=True)
class Rule:
    raw_type: int
    conditions: tuple  # pairs of (column name, required value)
    code: str


# The refinement rules of the report: raw type, subtype conditions, refined code.
REPORT_RULES = (
    Rule(7, (("remittance_type", 1),), "7.10"),
    Rule(7, (("remittance_type", 0),), "7.20"),
    Rule(32, (("remittance_type", 1),), "32.10"),
    Rule(32, (("remittance_type", 0),), "32.20"),
    Rule(1, (("bank_transfer_type", 0),), "1.00"),
    Rule(1, (("bank_transfer_type", 1),), "1.10"),
    Rule(2, (("card_tx_type", 0),), "2.00"),
    Rule(2, (("card_tx_type", 1), ("is_offline", True)), "2.11"),
    Rule(2, (("card_tx_type", 1), ("is_offline", False)), "2.12"),
    Rule(2, (("card_tx_type", 2),), "2.20"),
    Rule(2, (("card_tx_type", 3),), "2.30"),
    Rule(2, (("card_tx_type", 4),), "2.40"),
    Rule(2, (("card_tx_type", 5),), "2.50"),
    Rule(2, (("card_tx_type", 6),), "2.60"),
    Rule(2, (("card_tx_type", 7),), "2.70"),
    Rule(2, (("card_tx_type", 8),), "2.80"),
    Rule(2, (("card_tx_type", 9),), "2.90"),
)

# The ledger checks refine everything the report does except type 32.
LEDGER_CHECK_RULES = tuple(rule for rule in REPORT_RULES if rule.raw_type != 32)

# Columns a rule set may read; missing ones are treated as NULL.
SUBTYPE_COLUMNS = ("remittance_type", "bank_transfer_type", "card_tx_type", "is_offline")


def code_literal(code: str) -> Column:
    return F.lit(Decimal(code)).cast(CODE)


def refine_code(rules=REPORT_RULES, feature_type: str = "feature_type") -> Column:
    """The first rule whose raw type and conditions hold, else the raw type as a code.

    A NULL subtype satisfies no condition, so it falls through to ``<type>.00``;
    a NULL raw type gives a NULL code.
    """
    raw = F.col(feature_type)
    expression = None
    for rule in rules:
        condition = raw == F.lit(rule.raw_type)
        for column, value in rule.conditions:
            condition = condition & (F.col(column) == F.lit(value))
        expression = (F.when if expression is None else expression.when)(condition, code_literal(rule.code))
    fallback = raw.cast(CODE)
    return fallback if expression is None else expression.otherwise(fallback)


def parse_codes(codes) -> list[Decimal]:
    """Codes given as ``'1.00/2.12'`` text or an iterable, as exact decimals."""
    if isinstance(codes, str):
        codes = [part for part in codes.split("/") if part.strip()]
    return [Decimal(str(code).strip()).quantize(Decimal("0.01")) for code in codes]


def code_list(codes) -> list[Column]:
    return [F.lit(code).cast(CODE) for code in parse_codes(codes)]

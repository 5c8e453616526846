"""Column-level helpers shared by the operators."""

from tillkit.functions.keys import seeded_below, seeded_hash, seeded_unit, surrogate_key
from tillkit.functions.money import MONEY, MONEY_SUM, cents_to_dollars, money_sum

__all__ = ["MONEY", "MONEY_SUM", "cents_to_dollars", "money_sum", "surrogate_key",
           "seeded_hash", "seeded_below", "seeded_unit"]

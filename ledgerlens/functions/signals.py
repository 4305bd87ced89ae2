"""Reusable Column builders for payment signals, rules and scores.

Every builder returns a JVM-side expression, so the rules run inside whole-stage
code generation.  Money stays decimal: the balance-mismatch test is an exact
decimal comparison, and a null input never fires a signal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment types the fraud analyses look at ("in scope").
SCOPE_TYPES = ("CASH_OUT", "TRANSFER")
# Every payment type a valid ledger row may carry.
VALID_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")


def norm_type(col: str | Column = "type") -> Column:
    """Payment type trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def in_scope(type_col: str = "type") -> Column:
    """Cash-out and transfer payments (type already normalised)."""
    return F.col(type_col).isin(*SCOPE_TYPES)


def _fired(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def wipe() -> Column:
    """The sender's account is emptied: newbalanceorig = 0."""
    return _fired(F.col("newbalanceorig") == 0)


def fresh() -> Column:
    """The recipient had a zero opening balance: oldbalancedest = 0."""
    return _fired(F.col("oldbalancedest") == 0)


def mismatch() -> Column:
    """The recipient's balances do not add up, compared in exact decimal."""
    return _fired((F.col("oldbalancedest") + F.col("amount")) != F.col("newbalancedest"))


def mule_rule(over=400000) -> Column:
    """The mule rule: in scope, amount above ``over``, wipe, fresh and mismatch."""
    return (in_scope() & (F.col("amount") > F.lit(over).cast("decimal(18,2)"))
            & wipe() & fresh() & mismatch())


def point_score() -> Column:
    """Rule points: wipe 30, TRANSFER 25 or CASH_OUT 10, mismatch 20 (0-75)."""
    return (F.when(wipe(), 30).otherwise(0)
            + F.when(F.col("type") == "TRANSFER", 25).when(F.col("type") == "CASH_OUT", 10).otherwise(0)
            + F.when(mismatch(), 20).otherwise(0)).cast("int")


# Lower edges of the U-shaped amount points, with the points from that edge up.
AMOUNT_POINTS = ((None, 25), (5000, 5), (10000, 0), (250000, 10), (500000, 30), (1000000, 35))


def amount_points() -> Column:
    """U-shaped points: small and very large amounts score high."""
    a = F.col("amount")
    expr = None
    for i in range(len(AMOUNT_POINTS) - 1):
        upper = AMOUNT_POINTS[i + 1][0]
        cond = a < F.lit(upper)
        expr = F.when(cond, AMOUNT_POINTS[i][1]) if expr is None else expr.when(cond, AMOUNT_POINTS[i][1])
    return expr.otherwise(AMOUNT_POINTS[-1][1]).cast("int")


def enhanced_score() -> Column:
    """Point score plus amount points; at most 110 and not capped."""
    return (point_score() + amount_points()).cast("int")


def pct(num: Column, den: Column) -> Column:
    """100 × num / den as a double, null on a zero or null divisor."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null on a zero or null divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds, as a bigint (0 on no rows)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def round_half_up(col: Column, scale: int) -> Column:
    """Round a double half up at ``scale`` decimals through decimal arithmetic."""
    return F.round(col.cast("decimal(38,10)"), scale)

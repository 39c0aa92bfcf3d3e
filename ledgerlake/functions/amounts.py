"""Token units and transfer size labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base units per token: the token has 6 decimals.
TOKEN_DECIMALS = 6

# Size labels by token amount, first match wins, lower bounds inclusive.
SIZE_BUCKETS = (
    ("mega", 100000),
    ("whale", 10000),
    ("large", 1000),
    ("medium", 100),
    ("small", 10),
)
SMALLEST_BUCKET = "micro"
BUCKET_LABELS = tuple(label for label, _ in SIZE_BUCKETS) + (SMALLEST_BUCKET,)


def token_amount(amount_raw: Column, decimals: int = TOKEN_DECIMALS) -> Column:
    """Exact ``decimal(38,6)`` token amount: base units times 10^-6.

    Multiplying by a decimal literal keeps the result exact for every
    ``decimal(38,0)`` input, where a cast to scale 6 would overflow above 10^32.
    """
    unit = F.lit(Decimal(1).scaleb(-decimals))
    return (amount_raw * unit).cast(f"decimal(38,{decimals})")


def size_bucket(amount_token: Column, buckets=SIZE_BUCKETS, smallest: str = SMALLEST_BUCKET) -> Column:
    """The first label whose lower bound the token amount reaches."""
    expr = None
    for label, bound in buckets:
        cond = amount_token >= F.lit(Decimal(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(smallest) if expr is not None else F.lit(smallest)

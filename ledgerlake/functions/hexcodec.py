"""Hex text to integers and back, as built-in column expressions.

Chain values arrive as ``0x``-prefixed hex.  ``conv`` is 64-bit and silently
reads a bad digit as the end of the number, so every conversion is guarded by
one anchored regex that both validates the digits and bounds the number of
significant digits (leading zeros are free).  Amounts are up to 256 bits
wide; they are read as two 64-bit limbs into ``decimal(38,0)`` and become
null at 10^38 or more.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# '0x' followed by one or more hex digits of either case.
HEX_PATTERN = r"^0x[0-9a-fA-F]+\z"
# Valid hex with at most 15 / 16 / 32 significant digits (60 / 64 / 128 bits).
HEX60_PATTERN = r"^0x0*[0-9a-fA-F]{1,15}\z"
HEX64_PATTERN = r"^0x0*[0-9a-fA-F]{1,16}\z"
HEX128_PATTERN = r"^0x0*[0-9a-fA-F]{1,32}\z"

# Latest epoch second that a timestamp in microseconds can hold.
MAX_EPOCH_SECONDS = 2**63 // 10**6 - 1

# 2^64, the weight of the high 64-bit limb.
TWO_POW_64 = Decimal(2**64)


def is_hex(c: Column) -> Column:
    """True when ``c`` is '0x' plus hex digits; null stays null."""
    return c.rlike(HEX_PATTERN)


def hex_to_long(c: Column) -> Column:
    """Hex text to bigint; null when not valid hex or wider than a bigint.

    ``conv`` reads leading zeros without overflow, so the digits after the
    prefix are converted as they are."""
    return F.when(c.rlike(HEX64_PATTERN), F.conv(F.substring(c, 3, 2147483647), 16, 10).try_cast("bigint"))


def hex_to_decimal(c: Column) -> Column:
    """Hex text to an exact ``decimal(38,0)``; null when invalid or >= 10^38.

    Values below 2^60 (nearly all amounts) take a 64-bit path; wider ones are
    combined from two 64-bit limbs in decimal arithmetic."""
    small = F.conv(F.substring(c, 3, 2147483647), 16, 10).cast("bigint").cast("decimal(38,0)")
    return F.when(c.rlike(HEX60_PATTERN), small).otherwise(_wide_hex_to_decimal(c))


def _wide_hex_to_decimal(c: Column) -> Column:
    digits = F.substring(c, 3, 2147483647)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(32)), F.lit("0"))
    width = F.length(padded)
    hi = F.conv(F.substring(padded, width - 31, F.lit(16)), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.right(padded, F.lit(16)), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(TWO_POW_64)), lo).cast("decimal(38,0)")
    return F.when(c.rlike(HEX128_PATTERN), value)


def hex_to_epoch_seconds(c: Column) -> Column:
    """Hex epoch seconds to bigint, null when invalid or beyond a timestamp."""
    v = hex_to_long(c)
    return F.when(v <= MAX_EPOCH_SECONDS, v)


def long_to_hex(c: Column) -> Column:
    """bigint to '0x' plus lower-case hex digits."""
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))

"""Money amounts: text to an exact nine-decimal number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are held as DECIMAL(28,9): nine decimals, magnitude below 1e19.  Sums of
# them widen to DECIMAL(38,9), so totals are exact whatever the partitioning and
# are only turned into doubles at the end.
AMOUNT_TYPE = "decimal(28,9)"
SUM_TYPE = "decimal(38,9)"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional Java float suffix d/D/f/F, surrounding
# white space allowed.  NaN, Infinity, hex and anything else do not match.
_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?\s*$"
_SUFFIX = r"[dDfF](\s*)$"

# Amounts must be finite and below this magnitude.
AMOUNT_LIMIT = 10 ** 18


def parse_amount(text: Column) -> Column:
    """Amount text to DECIMAL(28,9), rounded half-up to nine decimals.

    Null when the text is absent, not a decimal number, or of magnitude 1e18 or
    more.  Parsing goes straight from text to decimal, never through a double, so
    long fractions round exactly.
    """
    value = F.when(text.rlike(_NUMBER),
                   F.regexp_replace(text, _SUFFIX, "$1")).try_cast(AMOUNT_TYPE)
    return F.when(F.abs(value) < F.lit(AMOUNT_LIMIT), value)


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT_TYPE)

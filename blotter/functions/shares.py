"""Shares and percentages rounded half up, exactly.

Floating-point `round` of `100 * n / total` disagrees between engines on exact
ties, so shares are computed in integers: with u = 10**places,

    share = floor((2 * scale * u * n + total) / (2 * total)) / u

which is `scale * n / total` rounded half up to `places` decimals, and 0 when
the total is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_share(n: Column, total: Column, scale: int = 100, places: int = 2) -> Column:
    """`scale * n / total` rounded half up to `places` decimals, as a double."""
    unit = 10**places
    numerator = n.cast("long") * (2 * scale * unit) + total.cast("long")
    whole = F.call_function("div", numerator, total.cast("long") * 2)
    return F.when(total == 0, F.lit(0.0)).otherwise(whole / unit).cast("double")


def percent(n: Column, total: Column) -> Column:
    """Percentage with 2 decimals, rounded half up."""
    return half_up_share(n, total, 100, 2)


def fraction(n: Column, total: Column) -> Column:
    """Fraction with 3 decimals, rounded half up."""
    return half_up_share(n, total, 1, 3)

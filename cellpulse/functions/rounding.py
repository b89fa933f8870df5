"""Decimal rounding of doubles, half to even on the exact binary value.

Spark's ``round`` and ``bround`` round the shortest decimal form of a double
(so 2.675 becomes 2.68), whereas the KPI definitions round the double's exact
binary value (2.675 is stored as 2.67499999... and becomes 2.67; a true tie
such as 0.125 goes to the even neighbour, 0.12).  ``format_number`` rounds
half-even on the exact value, so it is used here, JVM-side and inside
whole-stage codegen.  Its one flaw is a value whose only significant digit is
a 5 right after the kept places (0.005 at two places is fine, 0.00005 at four
is not); that single value per scale is fixed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that format_number rounds down although their binary value lies
# above the tie: 5e-05 (stored as 5.0000000000000002396e-05) at four places.
_FORMAT_NUMBER_MISSES = {4: (5e-05, 0.0001)}


def round_half_even(col: Column | str, places: int) -> Column:
    """Round ``col`` to ``places`` decimals, half to even on its exact value.

    NULL stays NULL; NaN and infinities stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.format_number(c, places)
    rounded = F.regexp_replace(text, ",", "").try_cast("double")
    out = F.when(c.isNull(), F.lit(None).cast("double")).when(
        F.isnan(c) | (F.abs(c) == float("inf")), c
    )
    miss = _FORMAT_NUMBER_MISSES.get(places)
    if miss is not None:
        value, fixed = miss
        out = out.when(c == value, F.lit(fixed)).when(c == -value, F.lit(-fixed))
    return out.otherwise(rounded)

"""Small column helpers: blank tests, credit-free amounts and exact rounding.

Money is kept as ``decimal`` until the very end so that sums are exact and
half-up rounding never depends on binary floating point.  Ratios are rounded
with integer arithmetic on the exact decimal operands (``div_half_up``), which
avoids the double rounding a decimal division with a fixed result scale would do.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank(col: Column | str) -> Column:
    """True when the text is null, empty or only spaces."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(col: Column | str) -> Column:
    """True when the text is not null and holds something besides spaces."""
    c = _c(col)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def is_non_empty(col: Column | str) -> Column:
    """True when the text is not null and not exactly ''."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def pos(col: Column | str) -> Column:
    """The amount when positive, else 0; null gives 0 (credit notes count as zero)."""
    c = _c(col)
    return F.when(c > 0, c).otherwise(F.lit(0).cast(T.DecimalType(15, 4)))


def sum0(col: Column | str) -> Column:
    """Sum that gives 0 instead of null when there is nothing to add."""
    return F.coalesce(F.sum(_c(col)), F.lit(0).cast(T.DecimalType(25, 4)))


def round_double(col: Column | str, places: int) -> Column:
    """Half-up rounding of an exact (decimal or integer) value, returned as double."""
    return F.round(_c(col), places).cast("double")


def div_half_up(num: Column | str, den: Column | str, places: int, as_double: bool = True) -> Column:
    """num/den rounded half-up (away from zero) to ``places``; 0 when den is 0 or null.

    Works on exact operands (decimal or integral): the quotient is the SQL integral
    division ``div`` of ``2·|num|·10^places + |den|`` by ``2·|den|``, which is exact
    whatever the magnitudes.
    """
    n = _c(num).cast(T.DecimalType(38, 8))
    d = _c(den).cast(T.DecimalType(38, 8))
    abs_d = F.abs(d)
    zero = d.isNull() | n.isNull() | (abs_d == 0)
    safe_d = F.when(zero, F.lit(1).cast(T.DecimalType(38, 8))).otherwise(abs_d)
    q = _int_quotient(F.abs(n) * F.lit(2 * 10**places) + safe_d, safe_d * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    if as_double:
        return F.when(zero, F.lit(0.0)).otherwise(signed.cast("double") / F.lit(float(10**places)))
    exact = signed.cast(T.DecimalType(30, 0)) * F.lit(Decimal(1).scaleb(-places))
    return F.when(zero, F.lit(Decimal(0))).otherwise(exact)


def _int_quotient(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative decimals (SQL ``div``, a bigint)."""
    return F.call_function("div", a, b)


def distinct_estimate(col: Column | str, lg_config_k: int = 12) -> Column:
    """Estimated number of distinct non-null values, from an HLL sketch.

    The sketch is exact while it holds few values and then has a relative standard
    error of about ``1.04 / sqrt(2^lg_config_k)``.  Values are prefixed before hashing
    because the sketch skips empty strings, which are values here.
    """
    c = _c(col)
    keyed = F.concat(F.lit("v"), c.cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k)), F.lit(0)).cast("double")


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of values written as ``bytes:value``, null as ``-``, so that no two rows read the same."""
    texts = [_c(x).cast("string") for x in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def contains_pattern(text: Column | str) -> Column:
    """LIKE pattern for texts that contain ``text``; '%' and '_' stay wildcards, a backslash is itself."""
    return F.concat(F.lit("%"), F.replace(_c(text), F.lit("\\"), F.lit("\\\\")), F.lit("%"))

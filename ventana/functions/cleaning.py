"""Cleaning projections applied to uploaded text and to stored date texts.

Each function returns a ``Column``; all of them stay inside Spark's generated
code (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ventana.schema import MONEY

# Regular expressions for the date-text shapes the reports recognise.
_ISO_LENIENT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_SLASH_LENIENT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_ISO_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SLASH_STRICT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}"
_MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}$"

# Texts that mean "no value" in a cleaned text cell.
_NULL_WORDS = ["nan", "None", "null"]

# Largest magnitude a ledger measure can hold (decimal(15,4)).
MEASURE_LIMIT = 10**11


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: Column | str) -> Column:
    """Remove every kind of surrounding whitespace, Unicode spaces included (``trim``
    only removes the ASCII space)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def clean_text(col: Column | str, default: str | None = None) -> Column:
    """Trimmed text; null and the words nan/None/null give ``default``; '' stays ''."""
    t = strip_whitespace(col)
    d = F.lit(default).cast(T.StringType())
    return F.when(t.isNull() | t.isin(*_NULL_WORDS), d).otherwise(t)


def numeric_or_null(col: Column | str) -> Column:
    """Parse a cell as a decimal, or null when it cannot be read at all.

    A plain number (``1.235e+03`` included) is read as is.  Any other text keeps only
    digits, '.' and '-', then is parsed; so ``S/ 1,234.50`` is 1234.5 and ``(50)`` is 50.
    """
    c = _c(col).cast(T.StringType())
    direct = _try_double(c)
    stripped = F.regexp_replace(c, r"[^0-9.\-]", "")
    return F.coalesce(_as_exact(c, direct), _as_exact(stripped, _try_double(stripped)))


def _try_double(c: Column) -> Column:
    return c.try_cast(T.DoubleType())


def _as_exact(text: Column, as_double: Column) -> Column:
    """Exact decimal of a numeric text: plain decimals go straight to decimal(38,10)."""
    plain = text.try_cast(T.DecimalType(38, 10))
    return F.when(as_double.isNull() | F.isnan(as_double), F.lit(None).cast(T.DecimalType(38, 10))) \
        .otherwise(F.coalesce(plain, as_double.try_cast(T.DecimalType(38, 10))))


def clean_number(col: Column | str, default: float = 0) -> Column:
    """A measure as decimal(15,4): the parsed value, or ``default`` when unreadable."""
    v = numeric_or_null(col)
    # try_cast: a value too large for the ledger gives null here; such rows are rejected
    # by ``measure_overflows`` rather than failing the whole job.
    return F.coalesce(F.round(v, 4), F.lit(default).cast(T.DecimalType(38, 10))).try_cast(MONEY)


def measure_overflows(col: Column | str) -> Column:
    """True when the cell parses to a value that a decimal(15,4) cannot hold."""
    c = _c(col).cast(T.StringType())
    as_double = F.coalesce(_try_double(c), _try_double(F.regexp_replace(c, r"[^0-9.\-]", "")))
    return F.coalesce(F.abs(as_double) >= F.lit(float(MEASURE_LIMIT)), F.lit(False))


# Date layouts tried in order; an ambiguous a/b/yyyy is read month-first unless
# the first field is over 12 (the day-first layout is tried after).
DATE_LAYOUTS = [
    "yyyy-M-d[ H:mm[:ss]]",
    "yyyy/M/d[ H:mm[:ss]]",
    "M/d/yyyy[ H:mm[:ss]]",
    "d/M/yyyy[ H:mm[:ss]]",
]


def parse_date(col: Column | str, fallback: Column | None = None, layouts: list[str] = DATE_LAYOUTS) -> Column:
    """Lenient timestamp parse of a date text; unreadable texts give ``fallback``."""
    t = strip_whitespace(col)
    tries = [F.try_to_timestamp(t, F.lit(fmt)).cast(T.TimestampNTZType()) for fmt in layouts]
    parsed = F.coalesce(*tries)
    return parsed if fallback is None else F.coalesce(parsed, fallback)


def sale_day(col: Column | str = "fecha") -> Column:
    """Day of a sale-date text, as people here write it: a/b/yyyy is day-first unless b is over 12."""
    iso, slashed, month_first, day_first = DATE_LAYOUTS
    return F.to_date(parse_date(col, layouts=[iso, slashed, day_first, month_first]))


def month_key_lenient(col: Column | str, fallback: str | None = "2024-01") -> Column:
    """Month 'YYYY-MM' of a sale-date text, first matching rule wins.

    ``YYYY-M-D...`` gives its first 7 characters; ``D/M/YYYY...`` gives the last 4
    characters, '-', and the second field padded to two digits; any other text with
    four consecutive digits gives those digits and '-01'; anything else gives
    ``fallback``.  Results not shaped like 'YYYY-MM' are null (dropped by callers).
    """
    t = _c(col)
    fb = F.lit(fallback).cast(T.StringType())
    key = (
        F.when(t.rlike(_ISO_LENIENT), F.substring(t, 1, 7))
        .when(
            t.rlike(_SLASH_LENIENT),
            F.concat(F.substring(t, -4, 4), F.lit("-"), F.lpad(F.split_part(t, F.lit("/"), F.lit(2)), 2, "0")),
        )
        .when(t.rlike("[0-9]{4}"), F.concat(F.regexp_extract(t, "([0-9]{4})", 1), F.lit("-01")))
        .otherwise(fb)
    )
    return F.when(key.rlike(_MONTH_SHAPE), key)


def month_key_strict(col: Column | str, fallback: str = "2024-01") -> Column:
    """Month of a date text with two-digit fields only: ``YYYY-MM-DD`` or ``DD/MM/YYYY``.

    Any other text (``2024-3-7``, ``5/3/2024``, null ...) lands in ``fallback``.
    """
    t = _c(col)
    return (
        F.when(t.rlike(_ISO_STRICT), F.substring(t, 1, 7))
        .when(t.rlike(_SLASH_STRICT), F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2)))
        .otherwise(F.lit(fallback))
    )

"""Column functions of the mart: date keys, sentinels, routing groups and casts.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Values the call log uses for "unknown": the English and the Spanish word.
SENTINELS = ("UNKNOWN", "DESCONOCIDO")

# Integer sentinel that replaces a missing integer.
MISSING_INT = -999999

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Routing groups of the VDN label, first match wins: (kind, pattern, group).
VDN_RULES = (
    ("prefix", "ATC", "FRONT"),
    ("prefix", "TECH", "TECH"),
    ("equals", "ABSORPTION", "ABSORPTION"),
)
VDN_DEFAULT = "RESTO"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp; independent of the session zone."""
    return F.unix_micros(_c(ts).cast("timestamp"))


def _whole(micros: Column, unit: int) -> Column:
    """Whole units since the epoch, rounded down, in integers: a double would round the last microseconds up."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = _whole(epoch_micros(ts), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def date_id(ts: str | Column) -> Column:
    """UTC date of an instant as the integer YYYYMMDD (NULL for NULL)."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0 to 23) of an instant."""
    return F.pmod(_whole(epoch_micros(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def is_known(col: str | Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """True when the value is present and not one of the sentinels (exact, case-sensitive).

    NULL gives false, never NULL, so the result can sit inside ``when``.
    """
    c = _c(col)
    return F.coalesce(c.isNotNull() & ~c.isin(*sentinels), F.lit(False))


def classify(col: str | Column, rules: Iterable[tuple[str, str, str]], default: str) -> Column:
    """First matching rule wins; a NULL value or NULL test falls through to ``default``.

    Each rule is ``(kind, pattern, value)`` with kind ``prefix`` or ``equals``.
    """
    c = _c(col)
    expr = None
    for kind, pattern, value in rules:
        if kind == "prefix":
            test = c.startswith(pattern)
        elif kind == "equals":
            test = c == F.lit(pattern)
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(test, F.lit(value)) if expr is None else expr.when(test, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def vdn_group(col: str | Column = "vdn_label") -> Column:
    """Routing group of a VDN label: FRONT, TECH, ABSORPTION or RESTO."""
    return classify(col, VDN_RULES, VDN_DEFAULT)


def round_to_long(col: str | Column) -> Column:
    """Round a double half away from zero to a bigint; NaN, infinities and overflow give NULL."""
    return F.round(_c(col).cast("double"), 0).try_cast("long")


def id_string(col: str | Column, floating: bool = False) -> Column:
    """An id as its plain decimal digits: no fraction and no exponent.

    Integer ids are cast directly.  Set ``floating`` for ids held as whole
    doubles, which then go through ``decimal(38,0)`` instead of the double's
    scientific rendering.
    """
    c = _c(col)
    return c.cast("decimal(38,0)").cast("string") if floating else c.cast("string")


def clean_integ(col: str | Column) -> Column:
    """Replace a missing integer by the sentinel -999999; other values pass unchanged."""
    return F.coalesce(_c(col).cast("long"), F.lit(MISSING_INT).cast("long"))


def register_clean_integ(spark: SparkSession, persistent: bool = True) -> None:
    """Register ``clean_integ(bigint) -> bigint`` as a SQL function in the session catalog.

    The function body is a SQL expression, so calls to it are inlined by the
    optimizer and add no Python stage.
    """
    kind = "" if persistent else "TEMPORARY "
    spark.sql(
        f"CREATE OR REPLACE {kind}FUNCTION clean_integ(x BIGINT) RETURNS BIGINT "
        f"RETURN coalesce(x, CAST({MISSING_INT} AS BIGINT))"
    )


def strip_ws(col: str | Column) -> Column:
    """Remove surrounding white space (Unicode white space, not only blanks)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def conform_decimal(col: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Parse text as ``DECIMAL(precision, scale)``; NULL when it does not fit.

    Accepted text, after trimming: an optional sign, digits, and optionally a
    point followed by digits.  The value is rounded half away from zero at
    ``scale`` decimals, using the digits as written (exact, no binary floats).
    """
    s = strip_ws(col)
    pattern = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?$"
    sign = F.regexp_extract(s, pattern, 1)
    whole = F.regexp_extract(s, pattern, 2)
    frac = F.regexp_extract(s, pattern, 3)
    kept = F.rpad(F.substring(frac, 1, scale), scale, "0") if scale else F.lit("")
    text = F.concat(whole, F.lit("."), kept) if scale else whole
    unit = F.lit(10 ** -scale).cast(f"decimal(38,{scale})")
    truncated = text.try_cast(f"decimal(38,{scale})")
    round_up = F.substring(frac, scale + 1, 1) >= F.lit("5")
    magnitude = F.when(round_up, F.try_add(truncated, unit)).otherwise(truncated)
    value = F.when(sign == "-", -magnitude).otherwise(magnitude)
    limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})") - unit
    fits = s.rlike(pattern) & (F.abs(value) <= limit)
    return F.when(fits, value.cast(f"decimal({precision},{scale})"))


def conform_date(col: str | Column) -> Column:
    """Parse text as a ``DATE`` written ``YYYY-MM-DD`` naming a real day; NULL otherwise."""
    s = strip_ws(col)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))

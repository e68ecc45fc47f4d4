"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage codegen; nothing evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sevlane import schema as S

# 2^52: hashes keep their first 13 hex digits (52 bits).
_TWO_52 = float(2**52)


def key_hash(seed: int, stream: str, key: Column | str) -> Column:
    """A 52-bit integer hash of ``"seed:stream:key"``.

    The value depends only on the seed, the stream name and the key, never on
    partitioning or row order, so every seeded operator is repeatable. It is
    the first 13 hex digits of the MD5 digest, which any SQL engine with
    ``md5`` can reproduce.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{stream}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")


def key_uniform(seed: int, stream: str, key: Column | str) -> Column:
    """A uniform draw in (0, 1) from ``key_hash``: ``(h + 0.5) / 2^52``."""
    return (key_hash(seed, stream, key).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def in_domain(column: str, domain=None) -> Column:
    """True when the value lies in the feature's domain, null when it is null."""
    kind, *spec = domain or S.DOMAINS[column]
    c = F.col(column)
    if kind == "range":
        return c.between(spec[0], spec[1])
    return c.isin(*spec[0])


def all_valid(columns=None) -> Column:
    """True only when every feature is non-null and in its domain."""
    cond = F.lit(True)
    for c in columns or S.FEATURES:
        cond = cond & F.coalesce(in_domain(c), F.lit(False))
    return cond


def all_present(columns=None) -> Column:
    """True when every feature is non-null (out-of-domain codes allowed)."""
    cond = F.lit(True)
    for c in columns or S.FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_code(column: Column | str) -> Column:
    """Trim white space on both ends and upper-case (``' pf07 '`` -> ``'PF07'``)."""
    column = F.col(column) if isinstance(column, str) else column
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def lookup(mapping: Mapping, key: Column | str) -> Column:
    """Look ``key`` up in a small fixed mapping held as a literal map.

    Unmatched and null keys give null. The map is a constant inside the
    generated code, so no join or broadcast is needed.
    """
    key = F.col(key) if isinstance(key, str) else key
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), key)


def round_half_up(column: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value, as reports show it."""
    return F.round(column, digits)


def percent_half_up(fraction: Column, digits: int = 1) -> Column:
    """``100 x fraction`` rounded half up, multiplied in decimal arithmetic.

    A double such as 0.5235 times 100 gives 52.349999999999994 in binary
    floating point; scaling the decimal value instead gives 52.35, which
    rounds to 52.4 as the stored figure intends.
    """
    scaled = fraction.cast("decimal(38,18)") * F.lit(100).cast("decimal(3,0)")
    return F.round(scaled, digits).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (timestamp_ntz or timestamp)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)

"""String handling: blank-padded ids, percent encoding, HTML escaping and number labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unpadded(c: str | Column) -> Column:
    """Drop the trailing blanks that fixed-width database columns carry."""
    return F.rtrim(col_of(c))


def padded_in(c: str, values: Iterable[str]) -> Column:
    """Whether ``c`` equals one of the values when trailing blanks are dropped on both sides.

    A trimmed comparison cannot use column statistics. The range from the smallest value to the
    largest one followed by any blanks follows from it, and lets a scan skip row groups.
    """
    values = sorted({v.rstrip(" ") for v in values if v is not None})
    if not values:
        return F.lit(False)
    # "!" is the character after the blank.
    return unpadded(c).isin(values) & (F.col(c) >= values[0]) & (F.col(c) < values[-1] + "!")


def rfc3986_encode(c: str | Column) -> Column:
    """Percent-encode UTF-8 bytes, keeping only ``A-Z a-z 0-9 - _ . ~``; null becomes ''.

    ``url_encode`` is form encoding (space as ``+``, ``*`` kept, ``~`` encoded); three
    replacements turn it into strict RFC 3986 encoding. A literal ``+`` is already ``%2B``.
    """
    enc = F.url_encode(F.coalesce(col_of(c), F.lit("")))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def html_escape(c: str | Column) -> Column:
    """Escape ``& < > " '`` for HTML text and attribute values; null stays null."""
    out = col_of(c).cast("string")
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def half_even_hundredths(num: Column, den: Column, scale: int = 100) -> Column:
    """``round_half_even(scale * num / den * 100)`` as an exact integer, for integer inputs.

    Works on the exact rational value (no floating point), so labels never depend on how a
    double happens to round. Null when ``den`` is 0 or null. Inputs must be non-negative.
    """
    n = num.cast("bigint") * F.lit(scale * 100)
    d = den.cast("bigint")
    # (n - n % d) / d is an exact integer below 2**53, so the double division is exact.
    q0 = F.when(d != 0, (n - n % d) / d).cast("bigint")
    r = n - q0 * d
    bump = F.when(r * 2 > d, 1).when((r * 2 == d) & (q0 % 2 == 1), 1).otherwise(0)
    return F.when(d != 0, q0 + bump)


def percent_label(hundredths: Column) -> Column:
    """``1.5%``, ``0.0%``, ``2.33%`` from integer hundredths: at least one decimal digit."""
    whole = (hundredths - hundredths % 100) / 100
    frac = hundredths % 100
    frac_txt = (
        F.when(frac == 0, F.lit("0"))
        .when(frac % 10 == 0, (frac / 10).cast("bigint").cast("string"))
        .otherwise(F.lpad(frac.cast("string"), 2, "0"))
    )
    return F.when(hundredths.isNotNull(), F.concat(whole.cast("bigint").cast("string"), F.lit("."), frac_txt, F.lit("%")))


def two_decimals(c: str | Column) -> Column:
    """A number rounded to two decimals and written with exactly two (``0.25``, ``1.40``)."""
    x = col_of(c)
    return F.when(x.isNotNull() & ~F.isnan(x), F.format_string("%.2f", x))

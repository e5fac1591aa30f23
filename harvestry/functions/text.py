"""Text and number rendering shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: Column | str) -> Column:
    """Lower-case, then strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and inner spaces stay; '' stays ''; NULL stays NULL.
    """
    return F.trim(F.lower(col(c)))


def without_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so aggregates that skip NULL also skip NaN."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round once, half up, on the value's decimal text (20.45 gives 20.5, 20.4499999 gives 20.4).

    Values of any size are rounded; NaN and infinities become NULL.
    """
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.round(c.cast("double"), places))


def one_decimal_text(c: Column | str, missing: str = "N/A") -> Column:
    """A number with exactly one decimal, rounded half up (31 gives '31.0')."""
    rounded = round_half_up(c, 1)
    return F.when(rounded.isNull(), F.lit(missing)).otherwise(F.format_string("%.1f", rounded))


def shortest_decimal_text(c: Column | str) -> Column:
    """The shortest plain decimal text that reads back as the same double.

    Tries 0 to 17 decimal places and keeps the first rounding that reads back
    exactly; trailing zeros and a bare decimal point are removed.
    """
    c = col(c)
    candidates = []
    for places in range(0, 18):
        rounded = F.round(c.try_cast("decimal(38,18)"), places)
        text = rounded.cast("string")
        candidates.append(F.when(text.cast("double") == c, text))
    picked = F.coalesce(*candidates, _plain_from_scientific(c))
    trimmed = F.regexp_replace(F.regexp_replace(picked, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(c.isNotNull() & ~F.isnan(c), trimmed)


def _plain_from_scientific(c: Column) -> Column:
    """Spark's own text of a double with its exponent written out as plain
    digits; used for magnitudes the decimal candidates cannot hold."""
    text = c.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"0+$", "")
    digits = F.when(digits == F.lit(""), F.lit("0")).otherwise(digits)
    size = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    split = F.concat(digits.substr(F.lit(1), exponent + 1), F.lit("."),
                     digits.substr(exponent + 2, size))
    padded = F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - size))
    large = F.when(size > exponent + 1, split).otherwise(padded)
    plain = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)

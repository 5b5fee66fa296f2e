"""Parse device-formatted numbers and compute sums that are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Spark's cast also accepts "nan", "1d" and "0x1p3", so validate the format before casting.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

_VALUE_DECIMAL_TYPE = "decimal(24,12)"
_TOTAL_DECIMAL_TYPE = "decimal(32,12)"


def parse_number(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point; null for any other input."""
    value = F.when(
        text.rlike(_NUMBER_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )
    # Modulo infinity preserves finite values and maps overflows like 1e999 to NaN without parsing twice.
    return F.nanvl(value % float("inf"), F.lit(None).cast("double"))


def exact_sum(value: Column) -> Column:
    """Aggregate readings into a decimal sum, exact to twelve decimal places for values below 2,000.

    Per-row decimal arithmetic would double the cost of a scan. Instead, each value is split into three
    17-bit integers, whose sums cannot overflow below 7e13 rows and are recombined once per group.
    """
    fixed_point = F.rint(value * 1e12).cast("long")
    high, middle, low = (
        F.sum(F.shiftright(fixed_point, shift).bitwiseAND(2**17 - 1)).cast(
            "decimal(19,0)"
        )
        for shift in (34, 17, 0)
    )
    # Dividing decimals this wide would lose precision, so rescale losslessly with an exponent suffix.
    return F.concat((high * 2**17 + middle) * 2**17 + low, F.lit("e-12")).cast(
        _TOTAL_DECIMAL_TYPE
    )


def narrow_total(total: Column) -> Column:
    """Cast a decimal total to a precision that leaves room to multiply it without losing scale."""
    return total.try_cast(_TOTAL_DECIMAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """Divide in decimal arithmetic and round half to even; null for a zero denominator.

    For example, 0.575 rounds to 0.58. In binary floating point it is just below the tie and would round to 0.57.
    """
    ratio = F.try_divide(narrow_total(numerator), denominator.cast("decimal(24,0)"))
    return F.bround(ratio, scale).cast("double")


def to_amount(value: Column) -> Column:
    """Convert a number of any magnitude to an amount struct for :func:`sum_amounts`.

    The value is stored as an ``exact`` decimal if representable and as a ``floating`` double otherwise,
    so extreme values like 1e300 or 1e-30 neither fail the job nor get silently dropped from a total.
    """
    exact = value.try_cast(_VALUE_DECIMAL_TYPE)
    fits_decimal = exact.cast("double").eqNullSafe(value)
    return F.struct(
        F.when(fits_decimal, exact).alias("exact"),
        F.when(~fits_decimal, value).alias("floating"),
    )


def sum_amounts(amounts: Column, over: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window, returning an amount struct."""
    sums = {field: F.sum(amounts[field]) for field in ("exact", "floating")}
    return F.struct(
        *(
            (total if over is None else total.over(over)).alias(field)
            for field, total in sums.items()
        )
    )


def amount_to_double(total: Column) -> Column:
    """Convert an amount struct to a double; 0 for an empty sum."""
    return F.coalesce(total["exact"].cast("double"), F.lit(0.0)) + F.coalesce(
        total["floating"], F.lit(0.0)
    )


def rounded_amount(total: Column, divisor: Column, scale: int) -> Column:
    """Divide an amount by a positive count, rounding as in :func:`rounded_ratio`."""
    is_empty = total["exact"].isNull() & total["floating"].isNull()
    fits_decimal = F.coalesce(total["floating"], F.lit(0.0)) == 0
    exact_result = F.when(is_empty, 0.0).when(
        fits_decimal, rounded_ratio(total["exact"], divisor, scale)
    )
    return F.coalesce(exact_result, F.bround(amount_to_double(total) / divisor, scale))

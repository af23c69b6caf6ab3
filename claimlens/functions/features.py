"""Scalar model features derived from one claim row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def power_feature(col: Column | str, exponent: int = 2) -> Column:
    """``col ** exponent`` as a double; null stays null."""
    col = _c(col).cast("double")
    out = col
    for _ in range(exponent - 1):
        out = out * col
    return out


def flag(cond: Column) -> Column:
    """1 where ``cond`` is true, else 0 (null conditions give 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def smoothed_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / (den + 1)``; a null operand or a zero denominator gives null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double") + F.lit(1.0))


def cross_category(a: Column | str, b: Column | str, sep: str = "_") -> Column:
    """``a + sep + b``; any null part gives null (``concat`` semantics, not ``concat_ws``)."""
    return F.concat(_c(a), F.lit(sep), _c(b))


def presence_flag(col: Column | str, sentinel: str = "Unknown") -> Column:
    """0 when the text equals ``sentinel`` exactly (case-sensitive), else 1."""
    return flag(_c(col) != F.lit(sentinel))


def threshold_flags(age: Column | str = "pi_age",
                    income: Column | str = "pi_annual_income") -> dict[str, Column]:
    """Senior (age >= 60), very old (>= 70), high income (>= 500,000) and low income
    (<= 100,000) flags.  They need not agree with the reporting bins."""
    age, income = _c(age), _c(income)
    return {
        "is_senior": flag(age >= 60),
        "is_very_old": flag(age >= 70),
        "is_high_income": flag(income >= 500000),
        "is_low_income": flag(income <= 100000),
    }

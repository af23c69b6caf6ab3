"""Reporting bins.

All bins are open on the left and closed on the right, ``(lo, hi]``; a value outside
every bin, or null, gets a null label and a null order.  (Spark's ``Bucketizer`` is
closed on the left, so it would put age 40 in the second bin.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


@dataclass(frozen=True)
class Binning:
    name: str          # label column, e.g. "age_group"
    order_name: str    # 1-based position column, e.g. "age_order"
    edges: tuple       # n + 1 increasing edges
    labels: tuple      # n labels

    def label(self, col: Column | str) -> Column:
        return _bin(col, self.edges, self.labels)

    def order(self, col: Column | str) -> Column:
        return _bin(col, self.edges, tuple(range(1, len(self.labels) + 1)))


def _bin(col, edges, values) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, value in zip(edges[:-1], edges[1:], values):
        cond = col > F.lit(lo)
        if hi != INF:
            cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


# Age groups in years: edges 0, 40, 50, 60, 70, 100.
AGE_BINS = Binning("age_group", "age_order", (0, 40, 50, 60, 70, 100),
                   ("≤40", "41-50", "51-60", "61-70", "70+"))

# Annual income groups in rupees (1L = one lakh = 100,000): edges 0, 1L, 2L, 3L, 5L, infinity.
INCOME_BINS = Binning("income_group", "income_order", (0, 100000, 200000, 300000, 500000, INF),
                      ("≤1L", "1-2L", "2-3L", "3-5L", "5L+"))

# Cover (sum assured) groups in rupees: edges 0, 1L, 3L, 5L, 10L, infinity.
SUM_ASSURED_BINS = Binning("sa_group", "sa_order", (0, 100000, 300000, 500000, 1000000, INF),
                           ("≤1L", "1-3L", "3-5L", "5-10L", "10L+"))


def bin_age(col: Column | str = "pi_age") -> Column:
    return AGE_BINS.label(col)


def bin_income(col: Column | str = "pi_annual_income") -> Column:
    return INCOME_BINS.label(col)


def bin_sum_assured(col: Column | str = "sum_assured") -> Column:
    return SUM_ASSURED_BINS.label(col)

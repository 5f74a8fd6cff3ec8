"""Loan arithmetic as column expressions: annuity payments and implied interest rates.

For principal S, monthly rate r and n monthly payments the annuity payment is
``A = S * r * (1 + r)^n / ((1 + r)^n - 1)`` (``S / n`` at r = 0). The payment grows with r, so
for a given payment A the implied rate is found by bisection; it exists only when n * A > S.
All work stays inside Spark expressions (``aggregate`` over a fixed sequence), so no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEWTON_STEPS = 16
#: Interest over the whole term (rate x term) below which the slope is taken from its power series.
SERIES_BELOW = 1e-4


def annuity(principal: Column, rate: Column, term: Column) -> Column:
    """Monthly payment for principal, monthly rate and term; NULL for missing inputs or term <= 0."""
    s, i, n = principal.cast("double"), rate.cast("double"), term.cast("double")
    growth = F.expm1(n * F.log1p(i))  # (1 + i)^n - 1 without cancellation for small i
    payment = F.when(i == 0, s / n).otherwise(s * i * (1 + 1 / growth))
    return F.when(s.isNotNull() & i.isNotNull() & n.isNotNull() & (n > 0), payment)


def annuity_slope(principal: Column, rate: Column, term: Column) -> Column:
    """Derivative of the annuity payment with respect to the monthly rate (rate > 0).

    Where hardly any interest accrues over the term, the exact formula subtracts nearly equal
    numbers and can give 0, so the first terms of its power series are used there.
    """
    s, r, n = principal.cast("double"), rate.cast("double"), term.cast("double")
    growth = F.expm1(n * F.log1p(r))
    series = (n + 1) / (2 * n) + r * (n - 1) * (n + 1) / (6 * n)
    exact = (1 + 1 / growth) * (1 - r * n / ((1 + r) * growth))
    return s * F.when(r * n < SERIES_BELOW, series).otherwise(exact)


def implied_monthly_rate(principal: Column, payment: Column, term: Column, steps: int = NEWTON_STEPS) -> Column:
    """Positive monthly rate r with annuity(S, r, n) = A, by Newton's method from above.

    NULL when S or A is not positive or n * A <= S (no positive rate fits). The annuity is an
    increasing convex function of r and exceeds S * r for every term, so starting at A / S
    (above the root) the iteration descends monotonically onto the root; a handful of steps
    reach machine precision. Each step is kept above a thousandth of the previous value so
    that it stays in the domain.
    """
    s, a, n = principal.cast("double"), payment.cast("double"), term.cast("double")

    def step(r, _):
        nxt = r - (annuity(s, r, n) - a) / annuity_slope(s, r, n)
        return F.greatest(nxt, r * 1e-3)

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), a / s, step)
    valid = (s > 0) & (a > 0) & (n * a > s)
    return F.when(valid, solved)


def candidate_terms(principal: Column, payment: Column, count: int = 60) -> Column:
    """Array of the ``count`` terms floor(S/A) .. floor(S/A) + count - 1 (NULL when a term
    does not fit an integer)."""
    first = F.floor(principal.cast("double") / payment.cast("double"))
    return F.sequence(first.try_cast("int"), (first.cast("double") + (count - 1)).try_cast("int"))


def with_implied_annual_rate(df: DataFrame, principal: str, payment: str, name: str,
                             min_annual: float = 0.05, max_annual: float = 0.8, count: int = 60,
                             digits: int = 5) -> DataFrame:
    """Add column ``name``: the annual rate implied by credit and monthly annuity.

    Among the candidate terms, take the first whose implied annual rate 12 * r(n) reaches
    ``min_annual``. The annuity falls as the term grows, so the test is a closed-form check of
    annuity(S, min_annual / 12, n) <= A; the rate is then solved once for the chosen term,
    rounded half to even and clipped to [min_annual, max_annual]. NULL when S or A is missing
    or not positive, or no candidate term qualifies.

    The chosen term and the unclipped rate are kept in their own projections so that the
    term search and the Newton iteration each run once per row.
    """
    s, a = F.col(principal).cast("double"), F.col(payment).cast("double")
    floor_rate = F.lit(min_annual / 12)
    qualifying = F.filter(candidate_terms(s, a, count),
                          lambda n: (n * a > s) & (annuity(s, floor_rate, n) <= a))
    with_term = df.withColumn("_rate_term", F.when((s > 0) & (a > 0), F.get(qualifying, 0)))
    with_annual = with_term.withColumn(
        "_rate_annual", F.bround(implied_monthly_rate(s, a, F.col("_rate_term")) * 12, digits))
    annual = F.col("_rate_annual")
    clipped = F.least(F.greatest(annual, F.lit(min_annual)), F.lit(max_annual))
    return with_annual.withColumn(name, F.when(annual.isNotNull(), clipped)).drop("_rate_term", "_rate_annual")

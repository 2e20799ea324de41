"""Sums, ratios and means that preserve monetary precision and handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding; return null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_from_total(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, using decimal division so equal means compare equal.

    As doubles, 0.30 / 3 and 0.10 / 1 differ in the last bit and would break a tie by accident.
    """
    return F.try_divide(total.cast("decimal(26,6)"), count).cast("double")


def exact_mean(amount: Column | str) -> Column:
    """Average a group's non-null amounts without ``avg``'s rounding to six decimal places."""
    return mean_from_total(F.sum(amount), F.count(amount))


def cosine_similarity(n_shared: Column, n_left: Column, n_right: Column) -> Column:
    """Compute the cosine similarity of two sets from their sizes and intersection size."""
    return n_shared / F.sqrt(n_left.cast("double") * n_right)


def cosine_rank_score(n_shared: Column, n_candidate: Column) -> Column:
    """Return a score that ranks an anchor's candidates like ``cosine_similarity``, with exact ties.

    The score is a single division of integers, so mathematically equal cosines give equal values.
    """
    return n_shared.cast("double") * n_shared / n_candidate

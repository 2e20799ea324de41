"""Date parts and labels. Inputs are dates, so results don't depend on the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese dashboard labels. Weekdays start with Sunday and months with January.
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)
MONTH_NAMES = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
SUNDAY, SATURDAY = 0, 6


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def months_apart(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def label(index: Column, labels: Sequence[str]) -> Column:
    """Look up a label by its zero-based index."""
    return F.lit(list(labels))[index]

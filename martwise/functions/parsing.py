"""Cell parsers that never fail: a cell that does not parse becomes NULL, and
the readers keep the raw text next to it so rejects can say why."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwise.functions.keys import ALL_DIGITS

ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(text: Column | str) -> Column:
    """Integer value of a cell that is only ASCII digits and fits an int, else NULL.
    Signs, spaces, decimals and exponents are rejected."""
    text = _col(text)
    return F.when(text.rlike(ALL_DIGITS), text.try_cast("int"))


def iso_date(text: Column | str) -> Column:
    """The day named by an exact ``YYYY-MM-DD`` text, NULL for other layouts
    and impossible days such as 2019-02-29."""
    text = _col(text)
    return F.when(text.rlike(ISO_DAY), text.try_cast("date"))


def zero_one_flag(value: Column | str) -> Column:
    """1 -> true, 0 -> false, anything else -> NULL."""
    value = _col(value)
    return F.when(value == 1, F.lit(True)).when(value == 0, F.lit(False))

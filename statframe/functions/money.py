"""Money stored as text, and money printed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters and marks stripped before a money value is parsed: dollar sign, comma,
# space and the double dash used for "no value".
_MONEY_NOISE = r"\$|,| |--"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def clean_currency(col: Column | str) -> Column:
    """Parse money text such as ``" $1,250,000 "`` to a double.

    ``$``, commas, spaces and ``--`` are removed; what is left must be an optional minus
    sign, digits and an optional decimal part, otherwise the result is null (``""``,
    ``"--"`` and ``"812k"`` give null, ``"-$5"`` gives -5).
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, _MONEY_NOISE, "")
    return F.when(stripped.rlike(_NUMBER), stripped.try_cast("double"))


def format_currency(col: Column | str) -> Column:
    """``$`` and the value truncated to a whole number with comma separators.

    Negative values read ``$-1,234``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(c.cast("long"), 0))

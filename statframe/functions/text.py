"""Text expressions: assembling, cleaning, tokenising and printing values as text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(cols: Sequence[Column | str], sep: str = " ") -> Column:
    """Join the non-null cells of ``cols`` in order; all null gives ``""``."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def clean_text(col: Column | str, word: str = "nan", substring: bool = False) -> Column:
    """Replace newlines and tabs by spaces and remove the token ``word``.

    By default only a whole word is replaced (a maximal run of letters, any case), so
    words that merely contain it stay intact. ``substring=True`` replaces every
    occurrence instead, which also splits longer words.
    """
    c = F.translate(_col(col), "\n\t", "  ")
    if substring:
        return F.regexp_replace(c, f"(?i){word}", " ")
    # the word comes first in the pattern, so that most places are passed over at once
    return F.regexp_replace(c, rf"(?i){word}(?<!\p{{L}}{word})(?!\p{{L}})", " ")


def tokenize(col: Column | str, stop_words: Sequence[str] | None = None) -> Column:
    """Lower-case, take every maximal run of ASCII letters, drop stop words.

    ``"Don't 2x café"`` gives ``[don, t, x, caf]``. Order and repeats are kept.
    """
    words = sorted({w.lower() for w in (stop_words or []) if re.fullmatch(r"[a-z]+", w.lower())})
    runs = F.regexp_extract_all(F.lower(_col(col)), F.lit("[a-z]+"), 0)
    return F.filter(runs, lambda run: ~run.isin(words)) if words else runs


def level_text(col: Column | str, dtype: DataType) -> Column:
    """A value as text for use as a group label.

    Strings are unchanged, integers print without decimals and doubles in their
    shortest decimal form with at least one decimal place (``1250.0``), never in
    scientific notation.
    """
    c = _col(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        plain = c.cast("string")
        exact = F.regexp_replace(
            F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""),
            r"\.$",
            ".0",
        )
        return F.when(plain.contains("E"), exact).otherwise(plain)
    return c.cast("string")

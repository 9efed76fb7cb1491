"""Column expressions. Every function returns a native Spark ``Column`` (no Python UDFs)."""

from statframe.functions.hashing import hash_uniform
from statframe.functions.money import clean_currency, format_currency
from statframe.functions.text import clean_text, concat_text, level_text, tokenize

__all__ = [
    "clean_currency",
    "format_currency",
    "clean_text",
    "concat_text",
    "hash_uniform",
    "level_text",
    "tokenize",
]

"""Column expressions: list splitting, date parsing and CSV tokenizing.

All of them are built from native Spark SQL functions, so they run inside
whole-stage code generation and never ship rows to Python.
"""
from trialspark.functions.text import (
    concat_text,
    fold_name,
    list_tokens,
    split_list,
    trim_spaces,
)

__all__ = [
    "concat_text",
    "fold_name",
    "list_tokens",
    "split_list",
    "trim_spaces",
]

"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""

from reportkit.operators import combine, ordered, params, reshape, rows, summarise

__all__ = ["combine", "ordered", "params", "reshape", "rows", "summarise"]

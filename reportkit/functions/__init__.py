"""Column expressions: date layouts, calendar arithmetic, display formats, text."""

from reportkit.functions import dates, text

__all__ = ["dates", "text"]

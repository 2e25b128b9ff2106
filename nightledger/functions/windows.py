"""SQL window expressions for forward and backward fill in linear time."""


def forward_fill(value: str, window: str) -> str:
    """Return SQL for the last non-null value at or before the current row."""
    return f"last({value}) IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING)"


def backward_fill(value: str, window: str) -> str:
    """Return SQL for the first non-null value at or after the current row.

    Uses ``lead`` because an ``UNBOUNDED FOLLOWING`` frame would take quadratic time.
    """
    return f"coalesce({value}, lead({value}) IGNORE NULLS OVER ({window}))"

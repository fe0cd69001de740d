"""The text of column functions as SQL expressions, for views kept in the catalog."""

from __future__ import annotations

from cadenza.functions.scalar import NUMBER_PATTERN
from cadenza.schemas import KEY_LABELS, NO_KEY


def safe_int(name: str) -> str:
    """``scalar.safe_int`` of a column, in SQL."""
    text = f"CAST({name} AS STRING)"
    return f"try_cast(round(CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast(trim({text}) AS DOUBLE) END, 0) AS BIGINT)"


def key_label(number: str) -> str:
    """Note name of a pitch class given as a SQL expression; anything but 0 to 11 is 'no key'."""
    labels = " ".join(f"WHEN {k} THEN '{label}'" for k, label in enumerate(KEY_LABELS))
    return f"CASE {number} {labels} ELSE '{NO_KEY}' END"

"""Strict conversion of API strings to warehouse types.

Spark's casts are more lenient than a relational database's: they parse '1.5f' as 1.5, '1e39' as
infinity and '1e-50' as zero. These expressions return null for such input instead.
"""

from __future__ import annotations

from starloom.model import MAX_TEXT_LENGTH

INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
NONZERO_MANTISSA_PATTERN = r"^[^eE1-9]*[1-9]"


def to_integer(text: str, data_type: str = "bigint") -> str:
    """Cast optionally signed ASCII digits to `data_type`, or null if malformed or out of range."""
    return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {data_type}) END"


def to_float(text: str) -> str:
    """Cast a decimal string to a 32-bit float, or null on bad input, overflow or underflow."""
    value = f"try_cast({text} AS float)"
    return f"""CASE
        WHEN NOT {text} RLIKE r'{DECIMAL_PATTERN}' OR abs({value}) = float('inf') THEN NULL
        WHEN {value} = 0 AND {text} RLIKE r'{NONZERO_MANTISSA_PATTERN}' THEN NULL
        ELSE {value} END"""


def convert(text: str, data_type: str) -> str:
    """Convert `text` to a warehouse type. Strings are truncated; see `too_long`."""
    if data_type == "string":
        return f"left({text}, {MAX_TEXT_LENGTH})"
    if data_type == "float":
        return to_float(text)
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    raise ValueError(f"No conversion from text to {data_type}")


def too_long(text: str) -> str:
    """Build a predicate that is true if truncating `text` would drop non-space characters."""
    # The byte length check is cheap and avoids counting characters for nearly every value.
    return f"(octet_length({text}) > {MAX_TEXT_LENGTH} AND length(rtrim({text})) > {MAX_TEXT_LENGTH})"

"""Strict CSV field splitting and type parsing. The functions take and return SQL expressions, so they compose.

Spark's built-in CSV reader maps columns by position, tolerates malformed quotes and accepts ``1e3`` or ``+5`` as
numbers. User-supplied files need stricter parsing, so that malformed lines are quarantined instead of misparsed.
"""

from __future__ import annotations

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?: *+"{_QUOTED_TEXT}" *+|{_PLAIN_TEXT})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf' *+"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+ *+'


def split_fields(line: str) -> str:
    """Split a line into fields and strip their enclosing quotes; null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_VALID_LINE}' THEN regexp_extract_all({line} || ',', r'{_FIELD_CONTENT},')
    END"""


def unescape_field(field: str) -> str:
    """Unescape doubled quotes and trim surrounding spaces."""
    return f"""trim(replace({field}, '""', '"'))"""


def is_missing(text: str) -> str:
    """Check whether a field represents a missing value (empty or ``NaN``)."""
    return f"({text} IN ('', 'NaN'))"


def parse_number(text: str, sql_type: str) -> str:
    """Parse plain decimal notation as ``int``, ``bigint`` or ``double``; null for other formats or on overflow."""
    number = f"try_cast({text} AS {sql_type})"
    if sql_type == "double":
        return f"IF({text} RLIKE r'{_DECIMAL}' AND abs({number}) < double('inf'), {number}, NULL)"
    return f"IF({text} RLIKE r'{_INTEGER}', {number}, NULL)"

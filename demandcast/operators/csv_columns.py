"""Column definitions and schema requirements for sales and request CSV files."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from demandcast.schema import FIVE_KEYS, MEASURES_SCHEMA, REQUESTS_SCHEMA


@dataclass(frozen=True)
class CsvColumn:
    """A column to read from CSV files.

    A ``required`` column must be in the header; an optional one falls back to ``default`` when absent. Only a
    ``nullable`` column may be empty or ``NaN``. ``header_name`` is its name in the source files, if different.
    """

    name: str
    sql_type: str
    required: bool = True
    nullable: bool = False
    default: str | None = None
    header_name: str | None = None


def _make_columns(names: Collection[str]) -> tuple[CsvColumn, ...]:
    types = {
        field.name: field.dataType.simpleString()
        for field in (*REQUESTS_SCHEMA, *MEASURES_SCHEMA)
    }
    unknown = sorted(set(names) - set(types))
    if unknown:
        raise ValueError(f"Unknown columns {unknown}; choose from {sorted(types)}.")
    measures = set(MEASURES_SCHEMA.names)
    return tuple(
        CsvColumn(
            name, types[name], required=name not in measures, nullable=name in measures
        )
        for name in names
    )


HISTORY_COLUMNS = _make_columns(["week", *FIVE_KEYS, *MEASURES_SCHEMA.names])
REQUEST_COLUMNS = _make_columns(REQUESTS_SCHEMA.names)

# Shared schema for history and request files: absent non-key columns default to 0.
LEARNER_COLUMNS = tuple(
    column if column.name in FIVE_KEYS else replace(column, required=False, default="0")
    for column in _make_columns([*REQUESTS_SCHEMA.names, "demand"])
)


def build_required_columns(names: Sequence[str] = ()) -> tuple[CsvColumn, ...]:
    """Build definitions for ``week``, ``product_id`` and the named columns, all required in the header."""
    unique_names = dict.fromkeys(["week", "product_id", *names])
    return tuple(
        replace(column, required=True) for column in _make_columns(unique_names)
    )


def with_header_names(
    columns: Sequence[CsvColumn], header_names: Mapping[str, str]
) -> tuple[CsvColumn, ...]:
    """Return copies of ``columns`` with their source header names taken from ``header_names``."""
    return tuple(
        replace(column, header_name=header_names.get(column.name)) for column in columns
    )

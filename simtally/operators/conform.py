"""Resolve manually entered column headers to canonical names.

Matching ignores case, whitespace, hyphens and underscores. Aliases are tried in priority order,
and if several headers normalize to the same name, the rightmost is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    map_filter,
    map_keys,
    transform_values,
)

from simtally.functions.text import canonical_label, canonical_name


class MissingColumnError(ValueError):
    """Raised when a required column is not found under any of its aliases."""


def find_column(headers: Sequence[str], aliases: Sequence[str]) -> int | None:
    """Return the index of the header that matches one of ``aliases``, or ``None``."""
    canonical_aliases = [canonical_name(name) for name in aliases]
    matches = [
        (-canonical_aliases.index(header), index)
        for index, header in enumerate(map(canonical_name, headers))
        if header in canonical_aliases
    ]
    return max(matches)[1] if matches else None


def find_column_in_row(headers: Column, aliases: Sequence[str]) -> Column:
    """Like :func:`find_column`, for headers stored in a map from column index to header."""
    normalized = transform_values(headers, lambda _, header: canonical_label(header))

    def find_last_index(name: str) -> Column:
        return array_max(
            map_keys(map_filter(normalized, lambda _, header: header == name))
        )

    return coalesce(*(find_last_index(canonical_name(name)) for name in aliases))


def conform_columns(
    df: DataFrame,
    required: Mapping[str, Sequence[str]],
    optional: Sequence[str] = (),
    table_name: str = "The table",
) -> DataFrame:
    """Select the requested columns from ``df`` and rename them to their canonical names.

    ``required`` maps each canonical name to its accepted aliases. Columns in ``optional`` are
    included if present.
    """
    headers = df.columns
    indices = {
        name: find_column(headers, aliases) for name, aliases in required.items()
    }
    missing = [
        " or ".join(required[name]) for name, index in indices.items() if index is None
    ]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column {'; '.join(missing)}. It has: {', '.join(headers)}"
        )
    indices |= {name: find_column(headers, [name]) for name in optional}
    # Headers that differ only by case are ambiguous to Spark, so select columns by position.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(headers))))
    return positional_df.selectExpr(
        *(
            f"c{index} AS `{name}`"
            for name, index in indices.items()
            if index is not None
        )
    )

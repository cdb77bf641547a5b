"""Parse manually entered cells into numbers, IDs, labels and column names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gelsieve.functions.literals import double, quoted, text

# Matches plain decimal numbers. A cast alone would also accept "1d", "0x1p3", "NaN" and "inf".
NUMBER_PATTERN = r"\A[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"

# At or above this magnitude, a double cannot distinguish consecutive integers.
ID_LIMIT = 2**53

# Common spreadsheet placeholders for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")

_MISSING_MARKERS_SQL = ", ".join(map(text, MISSING_MARKERS))


def finite(column: str) -> Column:
    """Cast a numeric column to double, or null if NaN or infinite. Spark orders NaN above infinity."""
    value = f"double({quoted(column)})"
    return F.expr(f"if(abs({value}) < {double(math.inf)}, {value}, NULL)")


def _number(column: str, lower_bound: float, upper_bound: float) -> str:
    cell = f"string({quoted(column)})"
    value = f"try_cast({cell} AS DOUBLE)"
    in_range = f"{value} > {double(lower_bound)} AND {value} < {double(upper_bound)}"
    if lower_bound == -upper_bound:
        in_range = f"abs({value}) < {double(upper_bound)}"
    return f"if({cell} RLIKE r'{NUMBER_PATTERN}' AND {in_range}, {value}, NULL)"


def to_number(column: str) -> Column:
    """Parse a cell as a double, or return null if it is not a finite decimal number."""
    return F.expr(_number(column, -math.inf, math.inf))


def to_id(column: str) -> Column:
    """Parse a cell as a material ID, truncating toward zero so "7", "7.0" and "7.9" all give 7."""
    return F.expr(f"bigint({_number(column, -ID_LIMIT, ID_LIMIT)})")


def to_label(column: str) -> Column:
    """Parse a cell as a label, truncating toward zero: 1 (gelled), 0 (did not gel), otherwise null."""
    return F.expr(f"int({_number(column, -1, 2)})")


def has_value(column: str) -> Column:
    """Check whether a sheet cell has a non-missing value. Returns null for a null cell."""
    return F.expr(f"{quoted(column)} NOT IN ({_MISSING_MARKERS_SQL})")


def any_has_value(cells_col: str) -> Column:
    """Check whether a cell array has any non-missing value. Unlike ``exists``, this supports codegen."""
    first_cell = f"get({quoted(cells_col)}, 0)"
    non_missing = (
        f"array_except({quoted(cells_col)}, array(NULL, {_MISSING_MARKERS_SQL}))"
    )
    return F.expr(
        f"if({first_cell} NOT IN ({_MISSING_MARKERS_SQL}), true, size({non_missing}) > 0)"
    )


def cell_value_at(cells_col: str, index_col: str) -> Column:
    """Return the raw text at the given index of a cell array, or null if it is missing."""
    cell = f"get({quoted(cells_col)}, {quoted(index_col)})"
    # The eleventh entry (NULL) makes Spark use a hash set instead of generating a comparison per marker.
    return F.expr(f"if({cell} IN ({_MISSING_MARKERS_SQL}, NULL), NULL, {cell})")


def named_cells(cells_col: str, positions_col: str) -> Column:
    """Return ``(column_name, cell)`` structs for name-to-index map entries, skipping missing cells."""
    return F.expr(f"""
        filter(
            transform(
                {quoted(positions_col)},
                at -> named_struct('column_name', at.key, 'cell', get({quoted(cells_col)}, at.value))),
            found -> found.cell NOT IN ({_MISSING_MARKERS_SQL}))""")


def clean_header(column: str) -> Column:
    """Trim a header and collapse Unicode whitespace to single spaces. Returns null if blank."""
    normalized = F.regexp_replace(quoted(column), r"\p{IsWhite_Space}+", " ")
    return F.nullif(F.trim(normalized), F.lit(""))


def sheet_kind(path_col: str = "file_path") -> Column:
    """Return the top-level directory of a sheet's path."""
    return F.substring_index(quoted(path_col), "/", 1)

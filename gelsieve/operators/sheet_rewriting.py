"""Write recomputed columns back into sheet rows, preserving the layout so they can be re-ingested."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.literals import text_array
from gelsieve.operators.frames import lookup_join
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import enrich
from gelsieve.operators.sheet_layouts import unnamed_header
from gelsieve.operators.sheets import Sheets
from gelsieve.schema import SAMPLE_KINDS
from gelsieve.settings import COMPUTED_HEADERS


def enriched_sheet_rows(sheets: Sheets, libraries: Libraries) -> DataFrame:
    """Return the banner, header and enriched accepted rows of each valid log or candidate sheet.

    A computed column overwrites the existing column of the same name or is appended on the right.
    All other columns keep their positions, and therefore their names.
    """
    layouts_df = _with_slots(sheets.passing(sheets.layouts, SAMPLE_KINDS))
    header_row = sheets.settings.header_row

    def with_cells(df: DataFrame, cells: Column) -> DataFrame:
        joined_df = lookup_join(df, layouts_df, "file_path", "inner")
        return joined_df.select("file_path", "row_no", cells.alias("cells"))

    header_cells = _merge_computed_cells(
        [F.lit(name) for name in COMPUTED_HEADERS.values()], _original_header
    )
    banner_and_header_df = with_cells(
        sheets.rows.filter(F.col("row_no") <= header_row),
        F.when(F.col("row_no") == header_row, header_cells).otherwise(F.col("cells")),
    )
    body_df = with_cells(
        enrich(sheets.samples_with_cells(SAMPLE_KINDS), libraries, sheets.settings),
        _merge_computed_cells(
            [F.col(name).cast("string") for name in COMPUTED_HEADERS], _original_cell
        ),
    )
    return banner_and_header_df.unionByName(body_df)


def _with_slots(layouts_df: DataFrame) -> DataFrame:
    """Build ``slots`` per sheet: the 1-based computed column index at each output position, or 0 if none."""
    headers_sql = text_array(COMPUTED_HEADERS.values())
    missing_sql = f"array_except({headers_sql}, map_keys(positions))"
    position_sql = f"coalesce(try_element_at(positions, name), width + array_position({missing_sql}, name) - 1)"
    positions_df = layouts_df.withColumn(
        "places", F.expr(f"transform({headers_sql}, name -> int({position_sql}))")
    )
    output_positions = F.sequence(
        F.lit(0), F.greatest(F.col("width") - 1, F.array_max("places"))
    )
    slots = F.transform(
        output_positions, lambda at: F.array_position("places", at).cast("int")
    )
    return positions_df.select("file_path", "unnamed", slots.alias("slots"))


def _merge_computed_cells(
    computed_cells: Sequence[Column], get_original: Callable[[Column], Column]
) -> Column:
    return F.transform(
        "slots",
        lambda slot, at: F.when(slot > 0, F.elt(slot, *computed_cells)).otherwise(
            get_original(at)
        ),
    )


def _original_cell(at: Column) -> Column:
    return F.get("cells", at)


def _original_header(at: Column) -> Column:
    """Return the header at index ``at``, or the generated name if the column is unnamed.

    Writing the name explicitly preserves the column even if all its values were in dropped rows.
    """
    return F.when(F.array_contains("unnamed", at), unnamed_header(at)).otherwise(
        _original_cell(at)
    )

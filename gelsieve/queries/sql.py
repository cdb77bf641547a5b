"""Shared common table expressions (CTEs) for the DuckDB reference queries.

They reimplement the cleaning rules as simply as possible, without optimizing for scale, and share
only names and weights with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from gelsieve.schema import (
    AXES,
    CATEGORICAL_FEATURES,
    DISTANCES,
    MATERIALS,
    NUMERIC_FEATURES,
    PROPERTIES,
    PROPERTY_NAMES,
    Material,
    Property,
)
from gelsieve.settings import COMPUTED_HEADERS, DEFAULTS, DESCRIPTOR_HEADERS


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def string_literals(values: Iterable[str]) -> str:
    return expand_template("'@'", values)


def number(cell: str) -> str:
    text = f"trim({cell}, ' ' || chr(9) || chr(10) || chr(13))"
    value = f"TRY_CAST({text} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def material_id(cell: str) -> str:
    value = number(cell)
    return f"CASE WHEN abs({value}) < 9007199254740992 THEN CAST(trunc({value}) AS BIGINT) END"


def score(properties: Iterable[Property] = PROPERTIES) -> str:
    return " + ".join(f"{prop.weight}::DOUBLE * {prop.name}" for prop in properties)


def distance(
    left_prefix: str, right_prefix: str, weights: Iterable[int] = (1, 1, 1)
) -> str:
    diffs = (f"({left_prefix}_{axis} - {right_prefix}_{axis})" for axis in AXES)
    return f"sqrt({' + '.join(f'{diff} * {diff} * {w}' for diff, w in zip(diffs, weights))})"


def join_libraries_sql(samples: str, library_suffix: str = "library") -> str:
    """Build SQL that left-joins samples to the three material libraries and adds Hansen distances."""
    distances = (
        f"{distance(a.prefix, b.prefix)} AS {name}"
        for name, (a, b) in DISTANCES.items()
    )
    joins = expand_template(f"LEFT JOIN @_{library_suffix} USING (@_id)", "abc", " ")
    return f"SELECT *, {', '.join(distances)} FROM {samples} {joins}"


def parse_samples_sql(source: str) -> str:
    """Build SQL that parses raw samples and adds their validation error, formulation and measured score."""
    return f"""
    SELECT *, substr(md5(formulation_key), 1, 12) AS formulation_id FROM (
        SELECT *, printf('%d|%d|%d|%.3f|%.2f', a_id, b_id, c_id, ratio_r3, solids_r2)
                  AS formulation_key FROM (
            SELECT *, {score()} AS score,
                   {_round_sql("ratio", 1000)} AS ratio_r3, {_round_sql("solids", 100)} AS solids_r2,
                   CASE WHEN a_id IS NULL OR b_id IS NULL OR c_id IS NULL THEN 'bad_key'
                        WHEN ratio IS NULL THEN 'bad_ratio'
                        WHEN solids IS NULL THEN 'bad_solids'
                        WHEN solids NOT BETWEEN 0 AND 100 THEN 'solids_range' END AS fault
            FROM (
                SELECT * REPLACE (
                           {expand_template(number("@") + " AS @", ("ratio", "crosslink_min", "solids"))},
                           {expand_template("CASE WHEN isfinite(@) THEN @ END AS @", PROPERTY_NAMES)}),
                       {material_id("monomer")} AS a_id,
                       {material_id("polymer")} AS b_id,
                       {material_id("solvent")} AS c_id,
                       CASE {material_id("formable")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label
                FROM {source})))"""


def _round_sql(value: str, scale: int) -> str:
    magnitude = f"round_even(abs({value}) * {scale}, 0) / {scale}"
    return f"CASE WHEN signbit({value}) THEN -({magnitude}) ELSE {magnitude} END"


def _library(material: Material) -> str:
    prefix = material.prefix
    return f"""
    {prefix}_entries AS (
        SELECT row_id, {material_id("material_id")} AS material_id, material_name, smiles,
               {expand_template(number("@") + " AS @", material.descriptors)}
        FROM {material.kind}s),
    {prefix}_library AS (
        SELECT {library_columns(material)} FROM {prefix}_entries WHERE material_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY row_id) = 1)"""


def library_columns(material: Material) -> str:
    prefix = material.prefix
    fields = expand_template(f"@ AS {prefix}_@", ("smiles", *material.descriptors))
    return f"material_id AS {prefix}_id, material_name AS {prefix}_name, {fields}"


def unpivot_sql(source: str, columns: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Build SQL that unpivots columns into ``name``, ``place`` (0-based position) and ``value``."""
    columns = list(columns)
    return f"""SELECT *, unnest([{string_literals(columns)}]) AS name, unnest(range({len(columns)})) AS place,
                      unnest([{expand_template(f"@::{data_type}", columns)}]) AS value FROM {source}"""


_NULL_MEASUREMENTS_SQL = (
    f"NULL::VARCHAR AS formable, {expand_template('NULL::DOUBLE AS @', PROPERTY_NAMES)}"
)

WITH_SAMPLES = f"""
WITH {", ".join(_library(material) for material in MATERIALS)},
    log_rows AS ({parse_samples_sql("experiments")}),
    candidate_rows AS ({parse_samples_sql(f"(SELECT *, {_NULL_MEASUREMENTS_SQL} FROM candidates)")}),
    made AS (SELECT * FROM log_rows WHERE fault IS NULL),
    proposed AS (SELECT * FROM candidate_rows WHERE fault IS NULL),
    complete AS (SELECT * FROM made WHERE score IS NOT NULL),
    made_table AS ({join_libraries_sql("made")}),
    proposed_table AS ({join_libraries_sql("proposed")}),
    labelled AS (SELECT * FROM made_table WHERE label IS NOT NULL)"""

WITH_EDITS = f"""{WITH_SAMPLES},
    latest_edits AS (
        SELECT * FROM ({parse_samples_sql("log_edits")})
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1)"""

WITH_FEATURES = f"""{WITH_SAMPLES},
    training_numbers AS ({unpivot_sql("labelled", NUMERIC_FEATURES)}),
    training_texts AS ({unpivot_sql("labelled", CATEGORICAL_FEATURES, "VARCHAR")}),
    medians AS (
        SELECT name, median(value) AS fill FROM training_numbers
        GROUP BY name HAVING count(value) > 0),
    filled_numbers AS (
        SELECT row_id, name, place, coalesce(value, fill) AS value
        FROM training_numbers JOIN medians USING (name)),
    scales AS (
        SELECT name, if(min(value) = max(value), min(value), avg(value)) AS centre,
               if(min(value) = max(value), 1, stddev_pop(value)) AS spread
        FROM filled_numbers GROUP BY name),
    categories AS (
        SELECT name, value, count(*) AS n,
               (row_number() OVER (ORDER BY place, value) - 1)::INT AS position
        FROM training_texts WHERE value IS NOT NULL GROUP BY name, place, value),
    modes AS (SELECT name, first(value ORDER BY n DESC, value) AS fill FROM categories GROUP BY name),
    candidate_indicators AS (
        SELECT row_id,
               coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot
        FROM (SELECT row_id, name, coalesce(value, fill) AS value
              FROM ({unpivot_sql("proposed_table", CATEGORICAL_FEATURES, "VARCHAR")})
              LEFT JOIN modes USING (name))
        LEFT JOIN categories USING (name, value) GROUP BY row_id)"""


def _cell_by_header_sql(header: str) -> str:
    return f"max(cell) FILTER (column_name = {header})"


_HEADERS = DEFAULTS.sample_headers()
_NAME_HEADER = "CASE kind WHEN 'monomer' THEN 'Monomer' WHEN 'polymer' THEN 'gCP' ELSE 'Solvent' END"
_SAMPLE_CELLS = ", ".join(
    f"{_cell_by_header_sql(repr(header))} AS {name}"
    for name, header in _HEADERS.items()
)
_DESCRIPTOR_CELLS = ", ".join(
    f"CASE WHEN kind IN ({string_literals(m.kind for m in MATERIALS if name in m.descriptors)}) "
    f"THEN {number(_cell_by_header_sql(repr(header)))} END AS {name}"
    for name, header in DESCRIPTOR_HEADERS.items()
)

WITH_SHEETS = rf"""{WITH_SAMPLES},
    kinded_rows AS (
        SELECT *, split_part(file_path, '/', 1) AS kind FROM sheet_rows
        WHERE kind IN ('monomer', 'polymer', 'solvent', 'log', 'candidate')),
    filled_cells AS (
        SELECT * FROM (
            SELECT file_path, kind, row_no, generate_subscripts(cells, 1)::INT AS col_no,
                   unnest(cells) AS cell
            FROM kinded_rows WHERE row_no >= 2)
        WHERE cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'None', 'NaN', 'nan')),
    sheet_columns AS (
        SELECT *, stem || if(nth = 0, '', '.' || nth) AS column_name FROM (
            SELECT *, row_number() OVER (PARTITION BY file_path, stem ORDER BY col_no) - 1 AS nth
            FROM (
                SELECT file_path, col_no, max(cell) FILTER (row_no = 2) AS raw_header,
                       count(*) FILTER (row_no > 2) AS n_filled,
                       count({number("cell")}) FILTER (row_no > 2) AS n_numbers,
                       coalesce(
                           nullif(trim(regexp_replace(
                               raw_header, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'), ' '), ''),
                           'Unnamed: ' || (col_no - 1)) AS stem
                FROM filled_cells GROUP BY file_path, col_no))),
    named_cells AS (
        SELECT file_path, kind, row_no, cell, column_name
        FROM filled_cells LEFT JOIN (
            SELECT file_path, column_name, min(col_no) AS col_no FROM sheet_columns GROUP BY ALL)
        USING (file_path, col_no) WHERE row_no > 2),
    sheet_samples AS (
        SELECT * REPLACE ({expand_template(number("@") + " AS @", PROPERTY_NAMES)}) FROM (
            SELECT file_path, kind, row_no, {_SAMPLE_CELLS},
                   coalesce(
                       list({{'column_name': column_name, 'cell': cell}} ORDER BY column_name) FILTER (
                           column_name NOT IN ({string_literals((_HEADERS | COMPUTED_HEADERS).values())})),
                       []) AS extra_cells
            FROM named_cells WHERE kind IN ('log', 'candidate') GROUP BY file_path, kind, row_no)),
    parsed_sheet_samples AS ({parse_samples_sql("sheet_samples")}),
    sheet_verdicts AS (
        SELECT file_path, kind, names,
               list_filter(
                   if(kind IN ('log', 'candidate'),
                      ['Monomer', 'P_A_to_B_wtfrac', 'P_solids_wt/c', 'Solvent', 'gCP'], ['ID']),
                   lambda header: NOT list_contains(coalesce(names, []), header)) AS missing_required,
               if(len(missing_required) > 0, 'missing_column', coalesce(fault, 'ok')) AS verdict
        FROM (SELECT DISTINCT file_path, kind FROM kinded_rows)
        LEFT JOIN (SELECT file_path, list(column_name) AS names FROM sheet_columns GROUP BY ALL)
            USING (file_path)
        LEFT JOIN (SELECT file_path, min(fault) AS fault FROM parsed_sheet_samples
                   WHERE fault <> 'bad_key' GROUP BY ALL) USING (file_path)),
    sheet_library AS (
        SELECT *, count(*) OVER (PARTITION BY kind, material_id) AS n_entries FROM (
            SELECT kind, {material_id(_cell_by_header_sql("'ID'"))} AS material_id,
                   {_cell_by_header_sql(_NAME_HEADER)} AS material_name,
                   {_cell_by_header_sql(_NAME_HEADER + " || '.1'")} AS smiles,
                   {_DESCRIPTOR_CELLS}, file_path, row_no
            FROM named_cells WHERE kind NOT IN ('log', 'candidate') GROUP BY file_path, kind, row_no)
        WHERE material_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kind, material_id ORDER BY file_path, row_no) = 1)"""

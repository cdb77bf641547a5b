"""Expressions for validating samples and building formulation keys and IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gelsieve.functions.literals import double, quoted
from gelsieve.schema import SETTING_FAULTS


def sample_rejection_reason(
    key_cols: Sequence[str], ratio_col: str, solids_col: str
) -> Column:
    """Return a sample's first validation failure, or null if valid. Expects parsed IDs and settings."""
    return F.expr(
        f"""
        CASE WHEN {" OR ".join(f"{quoted(key)} IS NULL" for key in key_cols)} THEN 'bad_key'
             WHEN {quoted(ratio_col)} IS NULL THEN 'bad_ratio'
             WHEN {quoted(solids_col)} IS NULL THEN 'bad_solids'
             WHEN {quoted(solids_col)} < 0 OR {quoted(solids_col)} > 100 THEN 'solids_range' END"""
    )


def first_setting_error() -> Column:
    """Return a file's first setting error based on its ``n_<fault>`` counts, or null if there is none."""
    cases = " ".join(f"WHEN n_{fault} > 0 THEN '{fault}'" for fault in SETTING_FAULTS)
    return F.expr(f"CASE {cases} END")


def round_setting(column: str, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in double precision.

    Persisted IDs depend on this exact rule: 0.545 must give 0.55 and 0.5015 must give 0.501.
    ``round`` and ``bround`` operate on the decimal representation and give different results.
    """
    scale = double(10**decimals)
    return F.expr(f"rint({quoted(column)} * {scale}) / {scale}")


def formulation_key(
    key_cols: Sequence[str], ratio: tuple[str, int], solids: tuple[str, int]
) -> Column:
    """Build a composite key from material IDs and rounded settings, e.g. ``1|10|100|0.500|10.00``.

    The key is null if any part is null. Each setting pairs a column from `round_setting` with its
    number of decimal places. Formatting follows C, so a tiny negative ratio gives ``-0.000``.
    """
    ids = (f"string({quoted(key)})" for key in key_cols)
    parts = (
        *ids,
        f"coalesce({_format_short_number(*ratio)}, {_format_long_number(*ratio)})",
        _format_short_number(*solids),
    )
    return F.expr("concat(" + ", '|', ".join(parts) + ")")


def _format_short_number(column: str, decimals: int) -> str:
    """Build SQL to format a value of up to 15 digits (null otherwise). Much faster than ``format_string``."""
    value = quoted(column)
    sign_of_zero = f"if({value} = 0 AND pow({value}, -1) < 0, '-', '')"
    return (
        f"concat({sign_of_zero}, string(try_cast({value} AS DECIMAL(15, {decimals}))))"
    )


def _format_long_number(column: str, decimals: int) -> str:
    """Build SQL to format a value of more than 15 digits, needed because the ratio is unbounded.

    Java pads with zeros where C prints the exact digits. Integer arithmetic recovers those digits
    up to about 2e37, the limit imposed by decimal precision.
    """
    value, limb_base = quoted(column), 2**62
    integer_part = f"cast(bigint({value} / {limb_base}) AS DECIMAL(19, 0)) * {limb_base} + bigint({value} % {limb_base})"
    fractional_part = f"rint(abs({value} % 1) * 1e{decimals}D) / 1e{decimals}D"
    return f"""
        CASE WHEN abs({value}) < {double(limb_base**2)}
                 THEN concat(string({integer_part}), substring(format_string('%.{decimals}f', {fractional_part}), 2))
             WHEN {value} IS NOT NULL THEN format_string('%.{decimals}f', {value}) END"""


def formulation_id(key_col: str, digits: int) -> Column:
    """Return the leading hex digits of the key's MD5 hash. IDs can collide, so group by the key."""
    return F.expr(f"substring(md5({quoted(key_col)}), 1, {digits:d})")

"""Everything a run can be told, with the defaults of the lab template."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from gelsieve.schema import PROPERTIES, Material, Property

# Column headers of the lab's spreadsheet templates, by canonical column name. A library sheet
# heads the structure with the material's header a second time, which reads as "<header>.1".
SAMPLE_HEADERS = {
    "sample_id": "sample#",
    "monomer": "Monomer",
    "polymer": "gCP",
    "solvent": "Solvent",
    "ratio": "P_A_to_B_wtfrac",
    "crosslink_min": "P_crosslink_time_min",
    "solids": "P_solids_wt/c",
    "formable": "1/0",
    "type_pn": "p- or n-",
}
COMPUTED_HEADERS = {
    "formulation_id": "formulation_id",
    "ratio_r3": "P_A_to_B_wtfrac_r3",
    "solids_r2": "P_solids_r2",
    "hsp_dist_a_c": "HSP_dist_A_C",
    "hsp_dist_a_b": "HSP_dist_A_B",
    "hsp_dist_b_c": "HSP_dist_B_C",
}
MATERIAL_HEADERS = {
    "monomer": {"material_id": "ID", "material_name": "Monomer", "smiles": "Monomer.1"},
    "polymer": {"material_id": "ID", "material_name": "gCP", "smiles": "gCP.1"},
    "solvent": {"material_id": "ID", "material_name": "Solvent", "smiles": "Solvent.1"},
}
DESCRIPTOR_HEADERS = {
    "mw": "MW",
    "pdi": "PDI",
    "boiling_point": "Boiling Point",
    "dielectric": "Dielectric",
    "hsp_dd": "HSP_dD",
    "hsp_dp": "HSP_dP",
    "hsp_dh": "HSP_dH",
}

MODEL_SIZES = ("full", "working", "quick")
SIZE_OPTIONS = ("trees", "depth", "leaf_rows")
EXTRA_LAYOUTS = ("columns", "json")


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        header_row: Row of a sheet that holds the column names, from 1. Rows above are a banner.
        tab: Workbook tab to read; the first one if None.
        headers: Headers that differ from the template, as ``{group: {column: header}}``. The
            groups are "sample", "monomer", "polymer" and "solvent".
        properties: The measured properties to read, predict and score, in scoring order.
        ratio_decimals: Decimals of the ratio that tell formulations apart.
        solids_decimals: Decimals of the solids content that tell formulations apart.
        id_digits: Hex digits of a formulation ID, at most 32.
        axis_weights: Factor of each squared coordinate difference in a solubility distance.
        strict: Stop on a bad ratio or solids content instead of setting the row or file aside.
        write_enriched: Whether training and ranking also save the enriched samples.
        extra_features: Further columns of a log table that models use. Sheets need no such list,
            because all their extra columns are used.
        open_table: Whether all unknown columns of a log table become features without being named.
        excluded_features: Columns that models must not use.
        extra_layout: Whether CSV exports give each extra column of the sheets a column of its own
            ("columns") or hold them all in one ("json").
        folds: Number of cross-validation folds.
        seed: Seed of the folds and of the learners.
        model_size: "full" for the largest ensembles, "working" for ones that fit in minutes, and
            "quick" for small ones that fit in seconds.
        learner_sizes: Sizes of single tree learners that override ``model_size``, as
            ``{name: {"trees": ..., "depth": ..., "leaf_rows": ...}}``. A boosting round is one tree.
        rows_per_fit_task: The most training rows that one task of a fit gets.
        forest_memory_mb: What each task may spend on a forest's split statistics. More means fewer
            passes over the rows, so raise it where executors have room.
        parallel_fits: The most fits of a task that share the cluster when one alone cannot fill it.
    """

    header_row: int = 2
    tab: str | None = None
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    properties: tuple[Property, ...] = PROPERTIES
    ratio_decimals: int = 3
    solids_decimals: int = 2
    id_digits: int = 12
    axis_weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    strict: bool = False
    write_enriched: bool = True
    extra_features: tuple[str, ...] = ()
    open_table: bool = False
    excluded_features: tuple[str, ...] = ()
    extra_layout: str = "columns"
    folds: int = 5
    seed: int = 42
    model_size: str = "full"
    learner_sizes: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    rows_per_fit_task: int = 25_000
    forest_memory_mb: int = 64
    parallel_fits: int = 24

    def __post_init__(self) -> None:
        groups = ("sample", *MATERIAL_HEADERS)
        decimals = (self.ratio_decimals, self.solids_decimals)
        rules = {
            "header_row counts from 1": self.header_row >= 1,
            f"headers has the groups {groups}": set(self.headers) <= set(groups),
            "property names must differ": len(self.weights) == len(self.properties),
            "decimals must lie between 0 and 6": all(
                0 <= count <= 6 for count in decimals
            ),
            "id_digits must lie between 1 and 32": 1 <= self.id_digits <= 32,
            "axis_weights takes three factors": len(self.axis_weights) == 3,
            "folds must be at least 2": self.folds >= 2,
            f"model_size is one of {MODEL_SIZES}": self.model_size in MODEL_SIZES,
            f"learner_sizes takes positive {SIZE_OPTIONS}": all(
                option in SIZE_OPTIONS and value >= 1
                for sizes in self.learner_sizes.values()
                for option, value in sizes.items()
            ),
            f"extra_layout is one of {EXTRA_LAYOUTS}": self.extra_layout
            in EXTRA_LAYOUTS,
            "rows_per_fit_task must be at least 1": self.rows_per_fit_task >= 1,
            "forest_memory_mb must be at least 1": self.forest_memory_mb >= 1,
            "parallel_fits must be at least 1": self.parallel_fits >= 1,
        }
        broken = [rule for rule, holds in rules.items() if not holds]
        if broken:
            raise ValueError("Invalid settings: " + "; ".join(broken))

    @classmethod
    def from_dict(cls, options: Mapping[str, Any]) -> Settings:
        """Settings from parsed JSON. A "weights" entry is applied with `with_weights`."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in options.items()
        }
        weights = values.pop("weights", None)
        if "properties" in values:
            values["properties"] = tuple(
                Property(**entry) for entry in values["properties"]
            )
        settings = cls(**values)
        return settings if weights is None else settings.with_weights(weights)

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(prop.name for prop in self.properties)

    @property
    def weights(self) -> dict[str, float]:
        return {prop.name: prop.weight for prop in self.properties}

    def with_weights(self, weights: Mapping[str, float]) -> Settings:
        """A copy with other score weights. A property that is not named weighs 0."""
        unknown = sorted(set(weights) - set(self.targets))
        if unknown:
            raise ValueError(f"Weights given for unknown properties: {unknown}")
        reweighted = (
            replace(p, weight=float(weights.get(p.name, 0))) for p in self.properties
        )
        return replace(self, properties=tuple(reweighted))

    def sample_headers(self) -> dict[str, str]:
        """Header of each column that is read from a log or candidate sheet."""
        measured = {prop.name: prop.header for prop in self.properties}
        return {**SAMPLE_HEADERS, **measured, **self.headers.get("sample", {})}

    def library_headers(self, material: Material) -> dict[str, str]:
        """Header of each column that is read from a library sheet."""
        descriptors = {name: DESCRIPTOR_HEADERS[name] for name in material.descriptors}
        own = self.headers.get(material.kind, {})
        return {**MATERIAL_HEADERS[material.kind], **descriptors, **own}


DEFAULTS = Settings()
WORKING = Settings(model_size="working")
QUICK = Settings(model_size="quick")

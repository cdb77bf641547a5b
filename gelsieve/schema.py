"""The data model: a log of samples that references three material libraries.

A formulation mixes a monomer (A), a conducting polymer (B) and a solvent (C). A sample is one
row of the experiment log or of a list of candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

# Hansen solubility coordinates: dispersion, polarity and hydrogen bonding.
AXES = ("hsp_dd", "hsp_dp", "hsp_dh")


@dataclass(frozen=True)
class Material:
    """One of the three material types and the column naming scheme of its library."""

    kind: str
    prefix: str
    descriptors: tuple[str, ...]

    def column(self, field: str) -> str:
        return f"{self.prefix}_{field}"

    @property
    def key(self) -> str:
        return self.column("id")

    @property
    def coordinates(self) -> list[str]:
        return [self.column(axis) for axis in AXES]


@dataclass(frozen=True)
class Property:
    """A measured property with its column name, sheet header and score weight."""

    name: str
    header: str
    weight: float = 0.0


MONOMER = Material("monomer", "a", ("mw", *AXES))
POLYMER = Material("polymer", "b", ("mw", "pdi", *AXES))
SOLVENT = Material("solvent", "c", ("boiling_point", "dielectric", *AXES))
MATERIALS = (MONOMER, POLYMER, SOLVENT)
MATERIAL_KEYS = tuple(material.key for material in MATERIALS)
DESCRIPTORS = ("mw", "pdi", "boiling_point", "dielectric", *AXES)

# Columns added to a sample by joining the material libraries.
LIBRARY_COLUMNS = tuple(
    material.column(field)
    for material in MATERIALS
    for field in ("name", "smiles", *material.descriptors)
)

DISTANCES = {
    "hsp_dist_a_c": (MONOMER, SOLVENT),
    "hsp_dist_a_b": (MONOMER, POLYMER),
    "hsp_dist_b_c": (POLYMER, SOLVENT),
}

# The properties of the lab template with their default score weights. The "Electical" typo
# matches the template's header.
PROPERTIES = (
    Property("mobility", "Mobility_cm2V-1s-1", 0.20),
    Property("transconductance", "Transconductance_mS", 0.20),
    Property("vth", "Vth_V", -0.05),
    Property("electrical_conductivity", "Electical_conductivity_Scm-1", 0.10),
    Property("on_off_ratio", "On-off_ratio", 0.05),
    Property("capacitance", "Volumetric_capacitance_C*", 0.15),
    Property("ionic_conductivity", "Ionic_conductivity", 0.05),
    Property("figure_of_merit", "uC*_Figure-of-merit", 0.20),
    Property("youngs_modulus", "Youngs_modulus", -0.10),
    Property("fracture_strain", "Fracture_strain", 0.10),
    Property("toughness", "Toughness", 0.05),
    Property("cyclability", "Cyclability", 0.05),
)
PROPERTY_NAMES = tuple(prop.name for prop in PROPERTIES)

PROCESS_SETTINGS = ("ratio", "crosslink_min", "solids")
COMPUTED_COLUMNS = ("formulation_id", "ratio_r3", "solids_r2", *DISTANCES)

# Columns that must be valid for a sample to be accepted.
REQUIRED_SAMPLE_COLUMNS = ("monomer", "polymer", "solvent", "ratio", "solids")

# Validation errors in check order. An invalid key rejects the row; an invalid setting rejects the file.
SETTING_FAULTS = ("bad_ratio", "bad_solids", "solids_range")
FAULTS = ("bad_key", *SETTING_FAULTS)

NUMERIC_FEATURES = (
    *MATERIAL_KEYS,
    *PROCESS_SETTINGS,
    "ratio_r3",
    "solids_r2",
    *DISTANCES,
    *(material.column(name) for material in MATERIALS for name in material.descriptors),
)
CATEGORICAL_FEATURES = ("type_pn", *(material.column("name") for material in MATERIALS))

# Identifiers, timestamps and notes. These are not used as features unless explicitly listed.
METADATA_COLUMNS = (
    *("row_id", "source_file", "file_path", "row_no", "edit_id"),
    *("sample_id", "formulation_key", "formulation_id"),
    *("made_at", "proposed_at", "edited_at", "notes"),
)

# Chemical structure columns are passed through but never used as features.
STRUCTURE_SUFFIX = "_smiles"

# A sheet's kind is the top-level directory of its path.
LIBRARY_KINDS = tuple(material.kind for material in MATERIALS)
SAMPLE_KINDS = ("log", "candidate")
SHEET_KINDS = (*LIBRARY_KINDS, *SAMPLE_KINDS)

PROBABILITY = "pred_formable_prob"
PREDICTED_LABEL = "pred_formable"

# A sample is predicted to gel if its probability exceeds this threshold.
GEL_THRESHOLD = 0.5


def predicted(name: str) -> str:
    """Return the prediction column name for a property."""
    return f"pred_{name}"

"""Score the Cartesian product of materials tile by tile, without materializing a row for each triple."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gelsieve.models.batch_scoring import Scorer
from gelsieve.models.fitted import FittedModel, ScreeningModel
from gelsieve.models.scorers import lists_to_columns
from gelsieve.operators.design_space import CandidateGrid
from gelsieve.schema import (
    DISTANCES,
    GEL_THRESHOLD,
    MONOMER,
    POLYMER,
    PROBABILITY,
    SOLVENT,
)

# Polymers have the highest cardinality, so they use the last axis, where NumPy is fastest.
_BROADCAST_SHAPES = {
    MONOMER.kind: (-1, 1, 1),
    SOLVENT.kind: (1, -1, 1),
    POLYMER.kind: (1, 1, -1),
}

# These columns exist only when a triple is materialized as a row.
_TRIPLE_COLUMNS = {"formulation_key", "formulation_id"}

_TOP_CANDIDATE_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in ("b_id", "n_formable", "a_id", "c_id")),
        *(f"{name} double" for name in (*DISTANCES, PROBABILITY, "score")),
    ]
)

Tile = Mapping[str, pa.StructArray]


def top_candidates_per_tile(
    grid: CandidateGrid, screening_model: ScreeningModel
) -> DataFrame | None:
    """Return the top-scoring formable triple and the ``n_formable`` count for each tile and polymer.

    Every triple is scored, and is formable if predicted to gel. Returns None if a model requires materialized rows.
    """
    spark = grid.polymers.sparkSession
    models = [
        model
        for model in (screening_model.classifier, screening_model.regressor)
        if model
    ]
    if any(
        _TRIPLE_COLUMNS & set(model.preprocessing.features.names) for model in models
    ):
        return None
    scorers = [model.scorer(spark) for model in models]
    if None in scorers:
        return None
    predictors = [
        _make_tile_predictor(grid, model, scorer)
        for model, scorer in zip(models, scorers)
    ]
    trained_targets = (
        screening_model.regressor.targets if screening_model.regressor else ()
    )
    weights = [
        (trained_targets.index(name), weight)
        for name, weight in grid.settings.weights.items()
        if name in trained_targets
    ]
    compute_distances = _make_distance_calculator(grid)
    select_top_candidates = _make_top_candidate_selector()

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                tile = {
                    kind: batch[kind][row_index].values for kind in _BROADCAST_SHAPES
                }
                distances = compute_distances(tile)
                probability, *properties = (
                    output
                    for predict in predictors
                    for output in predict(tile, distances)
                )
                score = sum(
                    (properties[index] * weight for index, weight in weights),
                    np.zeros(1),
                )
                yield select_top_candidates(
                    tile, {**distances, PROBABILITY: probability, "score": score}
                )

    def with_inputs(materials_df: DataFrame, model: FittedModel) -> DataFrame:
        return model.preprocessing.with_compact_inputs(
            model.preprocessing.features.extract(materials_df), model.task
        )

    widths = {model.task: len(model.preprocessing.compact_columns) for model in models}
    return grid.tiles(lambda df: reduce(with_inputs, models, df), widths).mapInArrow(
        score_tiles, _TOP_CANDIDATE_SCHEMA
    )


def _make_distance_calculator(
    grid: CandidateGrid,
) -> Callable[[Tile], dict[str, np.ndarray]]:
    """Build the per-tile equivalent of `pairwise_distances`. Each distance spans only the axes of its two materials."""
    weights = grid.settings.axis_weights
    material_pairs = {
        name: [(material.kind, material.coordinates) for material in pair]
        for name, pair in DISTANCES.items()
    }

    def compute_distances(tile: Tile) -> dict[str, np.ndarray]:
        distances = {}
        for name, pair in material_pairs.items():
            points = [
                [
                    tile[kind].field(c).to_numpy().reshape(_BROADCAST_SHAPES[kind])
                    for c in columns
                ]
                for kind, columns in pair
            ]
            distances[name] = np.sqrt(
                sum(
                    (a - b) * (a - b) * weight for a, b, weight in zip(*points, weights)
                )
            )
        return distances

    return compute_distances


def _make_tile_predictor(
    grid: CandidateGrid, model: FittedModel, scorer: Scorer
) -> Callable[[Tile, Mapping[str, np.ndarray]], list[np.ndarray]]:
    """Build a function that applies a model to a tile. Each feature is a distance or is read from its source material."""
    preprocessing = model.preprocessing
    inputs_field = model.task
    feature_by_col = dict(
        zip(preprocessing.features.columns, preprocessing.features.names)
    )
    names = [feature_by_col[column] for column in preprocessing.compact_columns]
    encoders = {
        feature_by_col[c]: preprocessing.number_encoder(c)
        for c in preprocessing.numbers
        if feature_by_col[c] in DISTANCES
    }
    kind_by_feature = dict.fromkeys(names, POLYMER.kind)
    kind_by_feature |= dict.fromkeys(grid.monomers.materials.columns, MONOMER.kind)
    kind_by_feature |= dict.fromkeys(grid.solvents.materials.columns, SOLVENT.kind)

    def predict(tile: Tile, distances: Mapping[str, np.ndarray]) -> list[np.ndarray]:
        inputs_by_kind = {
            kind: lists_to_columns(materials.field(inputs_field), len(names))
            for kind, materials in tile.items()
        }

        def get_feature_values(index: int, name: str) -> np.ndarray:
            if name in encoders:
                return encoders[name](distances[name])
            return inputs_by_kind[kind_by_feature[name]][index].reshape(
                _BROADCAST_SHAPES[kind_by_feature[name]]
            )

        return scorer([get_feature_values(*entry) for entry in enumerate(names)])

    return predict


def _make_top_candidate_selector() -> (
    Callable[[Tile, Mapping[str, np.ndarray]], pa.RecordBatch]
):
    """Build a selector for each polymer's best formable triple in a tile. Monomer and solvent sort order breaks ties."""
    keys = {material.kind: material.key for material in (MONOMER, SOLVENT, POLYMER)}

    def select_top_candidates(
        tile: Tile, outputs: Mapping[str, np.ndarray]
    ) -> pa.RecordBatch:
        a_ids, c_ids, b_ids = (
            tile[kind].field(key).to_numpy().astype(np.int64)
            for kind, key in keys.items()
        )
        shape = (len(a_ids), len(c_ids), len(b_ids))
        is_formable = np.broadcast_to(~(outputs[PROBABILITY] <= GEL_THRESHOLD), shape)
        scores = np.where(is_formable, outputs["score"], np.nan)
        max_scores = np.fmax.reduce(scores, axis=(0, 1))
        is_best = is_formable & ((scores == max_scores) | np.isnan(max_scores))
        n_formable = is_formable.sum(axis=(0, 1))
        (b_idx,) = n_formable.nonzero()
        a_idx, c_idx = np.divmod(
            is_best.reshape(-1, len(b_ids)).argmax(axis=0)[b_idx], len(c_ids)
        )
        best_outputs = {
            name: np.broadcast_to(values, shape)[a_idx, c_idx, b_idx]
            for name, values in outputs.items()
        }
        ids = {
            "b_id": b_ids[b_idx],
            "n_formable": n_formable[b_idx],
            "a_id": a_ids[a_idx],
            "c_id": c_ids[c_idx],
        }
        return pa.record_batch(ids | best_outputs)

    return select_top_candidates

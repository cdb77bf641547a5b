"""Tests that models and exports behave consistently across input counts and size settings."""

from __future__ import annotations

import csv
from dataclasses import replace

import numpy as np
import pytest
from gelsieve.models import learners
from gelsieve.models.features import Features, table_features
from gelsieve.models.training import fit_model, classification_examples
from gelsieve.settings import Settings
from tests.awkward import LOG_HEADER


def test_extra_columns_become_features_only_with_open_table(small_table):
    extra_columns = (
        "solids * 2 oven",
        "'x' `who.made`",
        "string(NULL) unfilled",
        "'C' own_smiles",
        "made_at checked_at",
    )
    df = small_table.selectExpr("*", *extra_columns)
    default_features = table_features(df)
    open_table_features = table_features(df, Settings(open_table=True))
    assert len(default_features.names) == 29
    assert open_table_features == Features(
        (*default_features.numeric, "oven"), (*default_features.categorical, "who.made")
    )

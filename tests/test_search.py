"""Candidate generation and argument checks of the model search (no Spark job needed)."""

from __future__ import annotations

import pytest

from riskframe.operators import training
from riskframe.functions.columns import dedupe_names, sanitize_name


def test_grid_lists_every_combination_and_random_is_seeded():
    grid = {"a": [1, 2, 3], "b": [0.1, 0.2]}
    combos = training.param_candidates(grid, "grid")
    assert len(combos) == 6 and {"a": 3, "b": 0.2} in combos
    first = training.param_candidates(grid, "random", n_iter=3, seed=7)
    assert first == training.param_candidates(grid, "random", n_iter=3, seed=7)
    assert len(first) == 3 and all(c in combos for c in first)
    assert training.param_candidates(grid, "random", n_iter=10) == combos


def test_unknown_choices_are_rejected():
    with pytest.raises(ValueError):
        training.param_candidates({"a": [1]}, "bayesian")
    with pytest.raises(ValueError):
        training.make_classifier("svm")
    with pytest.raises(ValueError):
        training.score_predictions(None, "kappa")


def test_names_are_made_safe_and_unique():
    assert sanitize_name("NAME_TYPE_SUITE_Spouse, partner") == "NAME_TYPE_SUITE_Spouse__partner"
    assert sanitize_name("ORG_Café/Bar") == "ORG_Café_Bar"
    assert dedupe_names(["A_x", "a_X", "A_x"], taken=["a_x_2"]) == ["A_x", "a_X_3", "A_x_4"]

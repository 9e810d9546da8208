"""Analysis plans: stored layout, lineage documents and the laws of their outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from fathom.operators import models
from fathom.plans import analyses


def test_model_step_rejects_unknown_algorithm_before_writing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(models.UnknownAlgorithm):
        analyses.classification_step(spark, small_dir, algorithm=" logistic regression", root=root)
    assert os.listdir(root) == []


def test_clean_loaded_statuses(spark, data_dir):
    out = analyses.clean_loaded(spark, data_dir).collect()
    for r in out:
        shrink = (r.rows_in - r.rows_out) / r.rows_in
        expected = "written" if r.max_shrink is None or shrink <= r.max_shrink else "rejected"
        assert r.status == expected

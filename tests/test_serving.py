"""Publishing, scoring with and explaining saved delay models."""

from __future__ import annotations

import math

import pytest

from contrail import jobs
from contrail.ml import models as MM

from .conftest import data_dir


def test_evaluation_uses_the_saved_model(spark):
    src = data_dir("sf0.01")
    jobs.saved_model(spark, src, "logistic") or jobs.train_logistic_delay_model(spark, src)
    before = jobs.store(spark).read("delay_models").count()
    found = {(r.section, r["item"]): r.value for r in jobs.evaluate_delay_model(spark, src, "train").collect() if r.section != "roc"}
    assert jobs.store(spark).read("delay_models").count() == before
    scored = MM.score(jobs.saved_logistic_model(spark, src)[0], jobs.prepared_inputs(spark, src).rows.where("split = 'train'")).collect()
    for a in (0, 1):
        for p in (0, 1):
            assert found.get(("confusion", f"actual={a},predicted={p}"), 0) == sum(r.delay_flag == a and r.predicted == p for r in scored)
    pairs = [(x.score > y.score) + (x.score == y.score) / 2 for x in scored if x.delay_flag for y in scored if not y.delay_flag]
    assert found["auc", "auc"] == pytest.approx(sum(pairs) / len(pairs))

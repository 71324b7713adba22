"""Metrics, scaling and the logistic fit on small rows built here, and the
shape of the feature pipeline's physical plan."""

from __future__ import annotations

import math
import os
import random
from courtline.plans.features.jobs import game_feature_table


def _report_brute(pairs):
    classes = sorted({y for y, _ in pairs} | {p for _, p in pairs})
    out, total = {}, len(pairs)
    for c in classes:
        tp = sum(1 for y, p in pairs if y == c and p == c)
        sup = sum(1 for y, _ in pairs if y == c)
        pred = sum(1 for _, p in pairs if p == c)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        out[str(c)] = (prec, rec, f1, sup)
    per = list(out.values())
    out["accuracy"] = (None, None, sum(1 for y, p in pairs if y == p) / total, total)
    out["macro avg"] = tuple(sum(r[i] for r in per) / len(per) for i in range(3)) + (total,)
    out["weighted avg"] = tuple(sum(r[i] * r[3] for r in per) / total for i in range(3)) + (total,)
    return out


def test_feature_pipeline_stays_in_the_jvm(spark, data_root):
    plan = game_feature_table(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan

"""Request validation and run order against a plain-Python restatement of the rules."""

from __future__ import annotations

import json
import os

import pytest

from fathom.functions.algorithms import ALLOWED_ALGORITHMS
from fathom.functions.playbook import TITLES
from fathom.plans import requests


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected_reason(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    jobs = doc.get("jobs")
    if not isinstance(doc.get("analysis-id"), str) or not isinstance(doc.get("database-id"), str) \
            or not isinstance(jobs, list):
        return "missing_field"
    for j in jobs:
        if not isinstance(j, dict) or not all(_is_int(j.get(k)) for k in ("id", "step", "from")) \
                or not isinstance(j.get("next"), list) or not all(_is_int(x) for x in j["next"]) \
                or not isinstance(j.get("title"), str):
            return "missing_field"
    if any(j["title"] not in TITLES for j in jobs):
        return "unknown_title"
    steps = [j["step"] for j in jobs]
    if len(set(steps)) < len(steps):
        return "duplicate_step"
    by_step = {j["step"]: j for j in jobs}
    for j in jobs:
        if j["from"] != 0 and j["from"] not in by_step:
            return "bad_graph"
        children = sorted(c["step"] for c in jobs if c["from"] == j["step"])
        if sorted(x for x in j["next"] if x != 0) != children:
            return "bad_graph"
    for j in jobs:
        cur, hops = j["from"], 0
        while cur != 0 and hops <= len(jobs):
            cur, hops = by_step[cur]["from"], hops + 1
        if cur != 0:
            return "bad_graph"
    for j in jobs:
        if "max-shrink" in j:
            v = j["max-shrink"]
            if not (v is None or v is False or (_is_num(v) and 0 <= v <= 1)):
                return "bad_parameter"
        if j["title"] in ALLOWED_ALGORITHMS and not isinstance(j.get("column"), str):
            return "bad_parameter"
        if "algorithm" in j:
            a = j["algorithm"]
            if not (a is False or (isinstance(a, str) and a in ALLOWED_ALGORITHMS.get(j["title"], []))):
                return "bad_parameter"
    return None


def expected_order(body: str):
    jobs = json.loads(body)["jobs"]
    by_step = {j["step"]: j for j in jobs}
    order = []

    def visit(step):
        order.append(step)
        for c in by_step[step]["next"]:
            if c != 0:
                visit(c)

    for j in jobs:
        if j["from"] == 0:
            visit(j["step"])
    return {s: i + 1 for i, s in enumerate(order)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from conftest import data_root
    return os.path.join(data_root(), request.param)


def test_quarantine_matches_rules(spark, folder):
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{folder}/playbooks.parquet").collect()}
    got = {r.request_id: r.reason for r in requests.quarantine_requests(spark, folder).collect()}
    want = {rid: expected_reason(b) for rid, b in bodies.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want


def test_run_order_is_depth_first(spark, folder):
    bodies = {r.request_id: r.body for r in spark.read.parquet(f"{folder}/playbooks.parquet").collect()}
    got = {}
    for r in requests.step_run_order(spark, folder).collect():
        got.setdefault(r.request_id, {})[r.step] = r.position
    assert got
    for rid, order in got.items():
        assert order == expected_order(bodies[rid])


def test_current_request_is_latest_valid(spark, folder):
    rows = spark.read.parquet(f"{folder}/playbooks.parquet").collect()
    best = {}
    for r in rows:
        if expected_reason(r.body) is not None:
            continue
        doc = json.loads(r.body)
        key = (doc["database-id"].lower(), doc["analysis-id"].lower())
        cand = (r.received_at, r.request_id, len(doc["jobs"]))
        n = best.get(key, (None, 0))[1]
        best[key] = (max(best[key][0], cand) if key in best else cand, n + 1)
    got = {(r.database_id, r.analysis_id): ((r.received_at, r.request_id, r.n_steps), r.n_submissions)
           for r in requests.current_requests(spark, folder).collect()}
    assert got == best


def test_chart_requests_name_the_kind_of_their_parent(spark, data_dir):
    titles = {(r["request_id"], r["output_path"]): r["title"]
              for r in requests.request_steps(spark, data_dir).collect() if r["output_path"]}
    charts = [r for r in requests.chart_requests(spark, data_dir).collect() if r["path"]]
    assert charts
    assert all(r["job_kind"] == titles[r["request_id"], r["path"]] for r in charts)

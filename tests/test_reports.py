"""Reports over requests, records, uploads and polls, on small tables with answers written by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from fathom.functions.playbook import parse_requests, quarantine_reason
from fathom.operators.profile import profile, profile_of_counts, top_values
from fathom.plans import analyses, requests, services

DAY = [dt.datetime(2026, 1, d) for d in range(1, 29)]
REQUESTS = "request_id long, received_at timestamp, channel string, body string"
RECORDS = ("record_id long, database_name string, collection_name string, minio_path string, directory_kind string,"
           " for_job_step string, job_json string, kind string, metadata_json string, inserted_at timestamp")
POLLS = ("update_id long, job_id long, service string, status string, reported_at timestamp, logged_at timestamp,"
         " message string")
LINES = "line_id long, upload_id long, object_key string, line_no int, line string, received_at timestamp"


def job(step, parent, title, following=(0,), **extra):
    return {"id": 100 + step, "step": step, "from": parent, "next": list(following), "title": title, **extra}


def body(jobs, analysis="a1"):
    return json.dumps({"analysis-id": analysis, "database-id": "DB", "jobs": jobs})


@pytest.fixture(scope="module")
def folder(spark):
    """One analysis of four steps: loaded and cleaned are stored, the model failed, a chart follows."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    steps = [job(1, 0, "data-load", [2]), job(2, 1, "cleaning", [3]),
             job(3, 2, "regression", [4], column="Yield", algorithm="linear regression"),
             job(4, 3, "visualize")]
    tables = {
        "playbooks": ([(1, DAY[1], "rest", body(steps)), (2, DAY[2], "rest", body([job(1, 0, "data-load") | {"id": 201}], "a2"))],
                      REQUESTS),
        "lineage_records": ([(i, "db", "analysis_a1", f"db/analysis-a1/{path}", None, None, None, None, None, at)
                             for i, path, at in [(1, "loaded-1", DAY[3]), (1, "loaded-1", DAY[3]),
                                                 (2, "cleaned-2", DAY[6])]], RECORDS),
        "service_updates": ([(1, 101, "data-loading", "completed", DAY[3], DAY[3], None),
                             (2, 102, "data-cleaning", "progress", DAY[4], DAY[4], None),
                             (3, 103, "spark", "FAILED", DAY[7], DAY[7], "out of memory"),
                             (3, 103, "spark", "FAILED", DAY[7], DAY[7], "out of memory")], POLLS),
        "raw_lines": ([(1, 1, "db/analysis-a1/raw/x", 1, "ann 1 2", DAY[2]),
                       (2, 2, "db/analysis-a1/raw/x", 1, "ann 1 3", DAY[5]),
                       (3, 3, "db/analysis-a9/raw/y", 1, "bob 1 2", DAY[2])], LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stale_outputs(spark, folder):
    assert rows(analyses.stale_outputs(spark, folder)) == [
        ("db/analysis-a1/loaded-1", "data-load", DAY[3], 1, DAY[5])]


def test_outcome_mismatches(spark, folder):
    assert rows(analyses.outcome_mismatches(spark, folder)) == [
        ("db", "a1", 2, "cleaning", 102, "db/analysis-a1/cleaned-2", "running", True)]


def test_failed_jobs(spark, folder):
    assert rows(services.failed_jobs(spark, folder)) == [
        (103, "spark", "out of memory", "db", "a1", "regression", "linear regression")]


def test_resume_plan_and_progress(spark, folder):
    assert rows(analyses.resume_plan(spark, folder)) == [
        ("db", "a1", 3, "regression", 3), ("db", "a1", 4, "visualize", 4), ("db", "a2", 1, "data-load", 1)]
    assert rows(analyses.progress(spark, folder)) == [
        ("db", "a1", 1, 3, 2, False, DAY[6]), ("db", "a2", 2, 1, 0, False, None)]


def test_orphan_uploads(spark, folder):
    assert rows(analyses.orphan_uploads(spark, folder)) == [
        ("request_without_upload", "db", "a2", None, 0),
        ("upload_without_request", "db", "a9", "db/analysis-a9/raw/y", 1)]


def test_chart_requests_and_edges(spark, folder):
    assert rows(requests.chart_requests(spark, folder)) == [
        (1, 4, "db/analysis-a1/regressed-3", "regression", "yield")]
    assert [r[2:4] for r in rows(requests.lineage_edges(spark, folder))] == [
        ("db/analysis-a1/cleaned-2", "db/analysis-a1/regressed-3"),
        ("db/analysis-a1/loaded-1", "db/analysis-a1/cleaned-2"),
        ("db/analysis-a1/raw", "db/analysis-a1/loaded-1"), ("db/analysis-a2/raw", "db/analysis-a2/loaded-1")]


@pytest.mark.parametrize("following, reason", [([2], None), ([0, 2], None), (["2"], "bad_graph"), ([2.5], "bad_graph"),
                                               ([2, None], "bad_graph"), ([], "bad_graph")])
def test_next_names_steps_by_integers(spark, following, reason):
    jobs = [job(1, 0, "data-load", following), job(2, 1, "cleaning")]
    df = spark.createDataFrame([(1, DAY[1], "rest", body(jobs))], REQUESTS)
    assert parse_requests(df).select(quarantine_reason()).first()[0] == reason


def test_top_values_rank_ties_by_code_point(spark):
    df = spark.createDataFrame([("d", v) for v in ["b", "B", "b", "é", "a", None]] + [("e", "z")], "dataset string, site string")
    assert rows(top_values(df, ["site"], "dataset", limit=3)) == [
        ("d", "site", 1, "b", 2), ("d", "site", 2, "B", 1), ("d", "site", 3, "a", 1), ("e", "site", 1, "z", 1)]


def test_lines_of_uploads_are_counted_without_sorting_them(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    key = "db/analysis-1/raw/x"
    lines = [(1, 5, key, 1, "ann 1 2", DAY[0]), (2, 5, key, 2, "old 1 2", DAY[0]),  # replaced
             (3, 4, key, 1, "ann 1 2", DAY[1]), (4, 4, key, 2, "ann 1 2", DAY[1]), (4, 4, key, 2, "ann 1 2", DAY[1]),
             (5, 4, key, 3, "broken", DAY[2]), (6, 6, "db/analysis-2/raw/y", 1, "broken", DAY[0])]
    spark.createDataFrame(lines, LINES).write.parquet(f"{root}/raw_lines.parquet")
    spark.createDataFrame([], REQUESTS).write.parquet(f"{root}/playbooks.parquet")
    orphans = analyses.orphan_uploads(spark, root)
    assert sorted((r.object_key, r.n_lines) for r in orphans.collect()) == [(key, 3), ("db/analysis-2/raw/y", 1)]
    plan = orphans._jdf.queryExecution().optimizedPlan().toString()
    assert "first(" not in plan and "LeftSemi" not in plan  # which sort all lines


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profile_carries_no_other_columns_with_a_value(spark):
    nan = float("nan")
    table = spark.createDataFrame(
        [("a", 1, 0.0, DAY[0], ["x", None]), ("a ", None, -0.0, DAY[0], ["x", "null"]),
         ("", 3, nan, None, ["x", None]), (None, 3, nan, DAY[1], None), ("a", 3, float("inf"), DAY[1], None)],
        "text string, whole int, number double, time timestamp, list array<string>")
    found = profile(table)
    first, last = (day.replace(tzinfo=dt.timezone.utc).timestamp() for day in DAY[:2])
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        "text": (4, 1, 3, None, None, None), "whole": (4, 1, 2, 1.0, 3.0, 2.5), "number": (5, 0, 3, 0.0, 0.0, 0.0),
        "time": (4, 1, 2, first, last, (first + last) / 2), "list": (3, 2, 2, None, None, None)}
    assert "Expand" not in plan_of(found)
    assert profile(table.limit(0)).count() == 5


def test_values_are_counted_before_they_meet_column_names(spark):
    counts = spark.createDataFrame([("a", "1", 2, 1.0), ("a", None, 3, None), ("a", "4", 1, 4.0)],
                                   "column_name string, value string, n long, num double")
    found = profile_of_counts(counts, ["a", "b"])
    assert rows(found) == [("a", 3, 3, 2, 1.0, 4.0, 2.0), ("b", 0, 0, 0, None, None, None)]
    assert plan_of(found).index("Join") < plan_of(found).index("Aggregate")

"""Jobs over analysis requests (``playbooks``): validation, steps, run order.

A request is valid when it passes every rule of
:func:`fathom.functions.playbook.quarantine_reason`.  The current request
of an analysis (database-id, analysis-id, lower-cased) is its valid
submission with the latest ``received_at`` (ties: greater request id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.algorithms import ALLOWED_ALGORITHMS
from ..functions.playbook import FOLDERS, output_path, parse_requests, quarantine_reason, run_order
from ..session import new_run_dir, read_table
from ..sources.merging import NEW, merge_rows
from ..sources.steps import write_step


def playbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playbooks")


def validated(requests: DataFrame) -> DataFrame:
    """Parsed requests with ``reason`` (null when valid)."""
    return parse_requests(requests).withColumn("reason", quarantine_reason())


def valid_requests(requests: DataFrame) -> DataFrame:
    return validated(requests).filter(F.col("reason").isNull())


def chosen_requests(valid: DataFrame) -> DataFrame:
    """The current valid request per analysis, with its submission count.

    One aggregation keyed by analysis; ``max`` over a struct picks the latest
    submission without a sort or a window.
    """
    latest = F.max(F.struct("received_at", "request_id", "jobs", "metadata_json"))
    return valid.groupBy("database_id", "analysis_id").agg(
        latest.alias("_c"), F.count(F.lit(1)).alias("n_submissions")).select(
        "database_id", "analysis_id",
        F.col("_c.request_id").alias("request_id"), F.col("_c.received_at").alias("received_at"),
        F.col("n_submissions").cast("bigint"), F.size("_c.jobs").alias("n_steps"),
        F.col("_c.jobs").alias("jobs"), F.col("_c.metadata_json").alias("metadata_json"))


def steps_of(requests: DataFrame) -> DataFrame:
    """One row per job of each request, with its normalized namespace and output path."""
    jobs = requests.select("request_id", "database_id", "analysis_id", "jobs",
                           F.explode("jobs").alias("j"))
    return jobs.select(
        "request_id", F.col("j.step").cast("int").alias("step"), "database_id", "analysis_id",
        F.col("j.from").cast("int").alias("parent_step"), F.col("j.title").alias("title"),
        F.col("j.id").alias("job_id"),
        F.when(F.col("j.algorithm_type") == "STRING", F.col("j.algorithm")).alias("algorithm"),
        F.when(F.col("j.column_type") == "STRING", F.col("j.column"))
        .when(F.col("j.column_type").isNotNull() & (F.col("j.column_type") != "VOID"), F.col("j.column"))
        .alias("target_column"),
        F.col("j.max_shrink").alias("max_shrink"),
        output_path(F.col("database_id"), F.col("analysis_id"), F.col("j.title"), F.col("j.step"))
        .alias("output_path"),
        F.col("j.pos").alias("pos"), F.col("j.job_json").alias("job_json"), "jobs")


STEP_COLUMNS = ["request_id", "step", "database_id", "analysis_id", "parent_step", "title", "job_id",
                "algorithm", "target_column", "max_shrink", "output_path"]


# --- jobs ------------------------------------------------------------------

def quarantine_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Invalid requests with the first rule each breaks, stored as a quarantine table."""
    bad = validated(playbooks(spark, data_dir)).filter(F.col("reason").isNotNull()) \
        .select("request_id", "reason")
    root = root or new_run_dir(spark, "request_quarantine")
    return spark.read.parquet(write_step(bad, root, "quarantine"))


def request_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of every valid request with its namespace and output path."""
    return steps_of(valid_requests(playbooks(spark, data_dir))).select(*STEP_COLUMNS)


def current_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current request per analysis, merged into the table that ``root`` holds from earlier runs."""
    keys = ["database_id", "analysis_id"]
    valid = valid_requests(playbooks(spark, data_dir)).select(*keys, "request_id", F.struct(
        "received_at", "request_id", F.size("jobs").alias("n_steps")).alias("latest"))

    def reduced(rows: DataFrame) -> DataFrame:
        return rows.filter(NEW).groupBy(*keys).agg(F.max("latest").alias("latest"), F.count("*").alias("n_submissions"))

    def combined(states: DataFrame) -> DataFrame:
        return states.groupBy(*keys).agg(F.max("latest").alias("latest"), F.sum("n_submissions").alias("n_submissions"))

    root = root or new_run_dir(spark, "current_requests")
    return merge_rows(valid, f"{root}/current_requests", ["request_id"], reduced, combined).select(
        *keys, "latest.request_id", "latest.received_at", "n_submissions", "latest.n_steps")


def step_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each step of each valid request in depth-first run order."""
    valid = valid_requests(playbooks(spark, data_dir)).withColumn("_order", run_order())
    steps = valid.select("request_id", "jobs", "_order", F.explode("jobs").alias("j"))
    return steps.select("request_id", F.col("j.step").cast("int").alias("step"),
                        F.array_position("_order", F.col("j.step")).cast("int").alias("position"),
                        F.col("j.title").alias("title"))


def _current_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_of(chosen_requests(valid_requests(playbooks(spark, data_dir))))


def _with_parent(steps: DataFrame) -> DataFrame:
    """Steps joined to their parent step of the same request (both per request)."""
    parent = steps.select(F.col("request_id").alias("_pr"), F.col("step").alias("_ps"),
                          F.col("title").alias("parent_title"),
                          F.col("output_path").alias("parent_path"),
                          F.col("target_column").alias("parent_column"))
    return steps.join(parent, (steps.request_id == parent._pr) & (steps.parent_step == parent._ps), "left") \
        .drop("_pr", "_ps")


def chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart request each visualize step sends: dataset path, step kind, column."""
    steps = _with_parent(_current_steps(spark, data_dir)).filter(F.col("title") == "visualize")
    kind = F.when(F.col("parent_title").isin(list(FOLDERS)), F.col("parent_title"))
    return steps.select("request_id", "step", F.col("parent_path").alias("path"), kind.alias("job_kind"),
                        F.lower("parent_column").alias("column"))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-to-child dataset edges each current analysis will produce."""
    steps = _with_parent(_current_steps(spark, data_dir)).filter(F.col("output_path").isNotNull())
    raw = F.concat(F.col("database_id"), F.lit("/analysis-"), F.col("analysis_id"), F.lit("/raw"))
    parent_path = (F.when(F.col("parent_step") == 0,
                          F.when(F.col("title") == "data-load", raw))
                   .otherwise(F.col("parent_path")))
    return steps.select("database_id", "analysis_id", parent_path.alias("parent_path"),
                        F.col("output_path").alias("child_path"), F.col("title").alias("child_title")) \
        .filter(F.col("parent_path").isNotNull())


def algorithm_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model kind and algorithm is requested, resubmissions included."""
    parsed = parse_requests(playbooks(spark, data_dir)).filter(F.col("is_object") & F.col("jobs_ok"))
    jobs = parsed.select(F.explode("jobs").alias("j")).filter(
        F.col("j.title").isin(list(ALLOWED_ALGORITHMS)))
    t = F.col("j.algorithm_type")
    algorithm = (F.when(t.isNull() | (t == "VOID") | F.col("j.algorithm_false"), F.lit("default"))
                 .otherwise(F.col("j.algorithm")))
    known = F.lit(False)
    for title, names in ALLOWED_ALGORITHMS.items():
        known = known | ((F.col("title") == title) & F.col("algorithm").isin(names))
    return (jobs.select(F.col("j.title").alias("title"), algorithm.alias("algorithm"))
            .groupBy("title", "algorithm").agg(F.count(F.lit(1)).alias("n_jobs"))
            .withColumn("known", (F.col("algorithm") == "default") | known))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and UTC day: requests, invalid requests, distinct analyses touched."""
    v = validated(playbooks(spark, data_dir))
    return v.groupBy("database_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        F.count_distinct("analysis_id").alias("n_analyses"))

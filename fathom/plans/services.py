"""Jobs over service progress polls (``service_updates``): job outcomes.

Polls may be delivered twice (same ``update_id``) and arrive late; order
is always by ``reported_at``, never by arrival.  The loader ends with
``completed``, the cleaner with ``complete`` and Spark with ``FINISHED``;
``error`` and ``FAILED`` are failures; anything else is not final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .requests import playbooks, valid_requests

# Final states reported by the loading, cleaning and Spark services.
SUCCESS_STATES = ["completed", "complete", "FINISHED"]
FAILURE_STATES = ["error", "FAILED"]


def service_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_updates").dropDuplicates(["update_id"])


def outcomes(updates: DataFrame) -> DataFrame:
    """One row per job: first service, polls, outcome, finish time and duration."""
    success = F.col("status").isin(SUCCESS_STATES)
    failure = F.col("status").isin(FAILURE_STATES)
    first = F.min(F.struct("reported_at", "update_id", "service"))
    agg = updates.groupBy("job_id").agg(
        first.alias("_f"), F.count(F.lit(1)).alias("n_polls"),
        F.max(success).alias("_ok"), F.max(failure).alias("_bad"),
        F.min(F.when(success | failure, F.col("reported_at"))).alias("finished_at"))
    outcome = F.when(F.col("_ok"), "succeeded").when(F.col("_bad"), "failed").otherwise("running")
    duration = (F.unix_micros("finished_at") - F.unix_micros("_f.reported_at")) / F.lit(1_000_000.0)
    return agg.select("job_id", F.col("_f.service").alias("service"), F.col("n_polls").cast("bigint"),
                      F.col("_f.reported_at").alias("first_reported_at"), outcome.alias("outcome"),
                      "finished_at", duration.alias("duration_seconds"))


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(service_updates(spark, data_dir))


def stuck_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that never reached a final state, with their latest poll."""
    ups = service_updates(spark, data_dir)
    final = F.col("status").isin(SUCCESS_STATES + FAILURE_STATES)
    last = F.max(F.struct("reported_at", "update_id", "status", "service"))
    agg = ups.groupBy("job_id").agg(last.alias("_l"), F.count(F.lit(1)).alias("n_polls"),
                                    F.max(final).alias("_final"))
    return agg.filter(~F.col("_final")).select(
        "job_id", F.col("_l.service").alias("service"), F.col("_l.status").alias("last_status"),
        F.col("_l.reported_at").alias("last_reported_at"), F.col("n_polls").cast("bigint"))


def latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per service: succeeded jobs and approximate median and 95th percentile duration."""
    done = job_outcomes(spark, data_dir).filter(F.col("outcome") == "succeeded")
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return done.groupBy("service").agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("_q")).select(
        "service", F.col("n_jobs").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed jobs with the request, step kind and algorithm that produced them."""
    ups = service_updates(spark, data_dir)
    first_fail = F.min(F.struct("reported_at", "update_id", "service", "message"))
    failed = ups.filter(F.col("status").isin(FAILURE_STATES)).groupBy("job_id").agg(first_fail.alias("_f"))
    valid = valid_requests(playbooks(spark, data_dir))
    jobs = valid.select("received_at", "request_id", "database_id", "analysis_id",
                        F.explode("jobs").alias("j"))
    latest = F.max(F.struct("received_at", "request_id", "database_id", "analysis_id",
                            F.col("j.title").alias("title"),
                            F.when(F.col("j.algorithm_type") == "STRING", F.col("j.algorithm")).alias("algorithm")))
    holder = jobs.groupBy(F.col("j.id").alias("job_id")).agg(latest.alias("_r"))
    return failed.join(holder, on="job_id", how="left").select(
        "job_id", F.col("_f.service").alias("service"), F.col("_f.message").alias("message"),
        F.col("_r.database_id").alias("database_id"), F.col("_r.analysis_id").alias("analysis_id"),
        F.col("_r.title").alias("title"), F.col("_r.algorithm").alias("algorithm"))

"""Analysis plans: model steps, the sample chain, fan-out and progress reports.

A step function runs one playbook step over a table, stores its output in
the dataset layout and records a lineage document.  The chain and fan-out
plans compose steps the way a playbook does; the progress plans compare the
current requests with the stored datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.playbook import run_order
from ..operators import charts, cleaning, models
from ..session import new_run_dir
from ..sources import uploads as up
from ..sources.steps import (
    STEP_FOLDERS, append_lineage, append_lineage_frame, lineage_frame, lineage_row, step_path, write_step,
)
from ..sources.storage import write_tables
from .lineage import lineage_records
from .measurements import IDS, MEASURES, samples, shared_cleaned_samples
from .requests import chosen_requests, playbooks, steps_of, valid_requests
from .services import job_outcomes
from .uploads import raw_lines

SAMPLE_DATABASE = "fathom"
SAMPLE_ANALYSIS = "sample"
SAMPLE_LIMIT = 0.56


def store_step(df: DataFrame, root: str, database_id: str, analysis_id: str, job: dict) -> DataFrame:
    """Write a step's table to its layout path, record lineage, return the stored table."""
    path = step_path(database_id, analysis_id, job["title"], job["step"])
    location = write_step(df, root, path)
    stored = df.sparkSession.read.parquet(location)
    append_lineage(df.sparkSession, root, [lineage_row(
        database_id, analysis_id, path, STEP_FOLDERS[job["title"]][1], job=job, location=location,
        row_count=stored.count())])
    return stored


def model_step(df: DataFrame, job: dict, root: str, database_id: str, analysis_id: str,
               id_cols: list[str] = IDS) -> DataFrame:
    """Run a classification, regression or clustering job over ``df`` and store its output.

    The target column matches without regard to case; an unknown algorithm
    or a missing column raises before anything is written.
    """
    title = job["title"]
    column = job.get("column")
    if title in ("classification", "regression") and not isinstance(column, str):
        raise KeyError(f"{title} step {job.get('step')} names no target column")
    exclude = [c for c in id_cols if c in df.columns]
    algorithm = job.get("algorithm", False)
    if title == "classification":
        res = models.classify(df, column, algorithm, exclude=exclude)
    elif title == "regression":
        res = models.regress(df, column, algorithm, exclude=exclude)
    elif title == "clustering":
        res = models.cluster(df, column, algorithm, exclude=exclude)
    else:
        raise ValueError(f"{title!r} is not a model step")
    return store_step(res.predictions, root, database_id, analysis_id, job)


def _job(step: int, title: str, parent: int, algorithm=False, column=None, **extra) -> dict:
    job = {"id": step, "step": step, "from": parent, "next": [0], "title": title, "save": False}
    if title in ("classification", "regression", "clustering"):
        job["algorithm"] = algorithm
        job["column"] = column
    job.update(extra)
    return job


def classification_step(spark: SparkSession, data_dir: str, algorithm=False, column: str = "quality",
                        root: str | None = None) -> DataFrame:
    """The classification step over cleaned samples, stored at classified-3."""
    root = root or new_run_dir(spark, "classification_step")
    cleaned = shared_cleaned_samples(spark, data_dir)
    out = model_step(cleaned, _job(3, "classification", 2, algorithm, column), root,
                     SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    target = [c for c in out.columns if c.lower() == column.lower()][0]
    return out.select(*IDS, F.col(target).alias("quality"), F.col("prediction").cast("int"))


def regression_step(spark: SparkSession, data_dir: str, algorithm=False, column: str = "yield_kg",
                    root: str | None = None) -> DataFrame:
    """The regression step over cleaned samples, stored at regressed-3."""
    root = root or new_run_dir(spark, "regression_step")
    cleaned = shared_cleaned_samples(spark, data_dir)
    out = model_step(cleaned, _job(3, "regression", 2, algorithm, column), root,
                     SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    target = [c for c in out.columns if c.lower() == column.lower()][0]
    return out.select(*IDS, F.col(target).alias("yield_kg"), F.col("prediction").cast("double"))


def clustering_step(spark: SparkSession, data_dir: str, algorithm=False, column: str = "vessel_class",
                    root: str | None = None) -> DataFrame:
    """The clustering step over the cleaned measurements, stored at clustered-3."""
    root = root or new_run_dir(spark, "clustering_step")
    cleaned = shared_cleaned_samples(spark, data_dir)
    carried = [c for c in cleaned.columns if c.lower() == column.lower()]
    if not carried:
        raise KeyError(f"column {column!r} not found")
    table = cleaned.select(*IDS, carried[0], *MEASURES)
    out = model_step(table, _job(3, "clustering", 2, algorithm, column), root,
                     SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    return out.select(*IDS, F.col(carried[0]).alias("vessel_class"),
                      F.col("prediction").cast("int").alias("cluster"))


def sample_chain(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The sample analysis: clean (limit 0.56), classify quality, chart the confusion counts.

    Stores cleaned-2 and classified-3 with lineage; fails with no output when
    cleaning shrinks the table beyond the limit.
    """
    root = root or new_run_dir(spark, "sample_chain")
    raw = samples(spark, data_dir)
    cleaned = cleaning.clean(raw, max_shrink=SAMPLE_LIMIT)
    stored = store_step(cleaned, root, SAMPLE_DATABASE, SAMPLE_ANALYSIS,
                        _job(2, "cleaning", 1, **{"max-shrink": SAMPLE_LIMIT}))
    job = _job(3, "classification", 2, "logistic regression", "quality")
    classified = model_step(stored, job, root, SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    return charts.confusion(classified, "quality").select(
        F.col("actual").cast("int"), F.col("predicted").cast("int"), "n")


def sample_fanout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One cleaned table feeding a classification (step 3) and a regression (step 5) branch."""
    root = root or new_run_dir(spark, "sample_fanout")
    cleaned = shared_cleaned_samples(spark, data_dir)
    cls = model_step(cleaned, _job(3, "classification", 2, "decision tree classifier", "quality"),
                     root, SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    reg = model_step(cleaned, _job(5, "regression", 2, "linear regression", "yield_kg"),
                     root, SAMPLE_DATABASE, SAMPLE_ANALYSIS)
    return cls.select(F.lit(3).alias("step"), *IDS, F.col("quality").cast("double").alias("target"),
                      F.col("prediction").cast("double")).unionByName(
        reg.select(F.lit(5).alias("step"), *IDS, F.col("yield_kg").cast("double").alias("target"),
                   F.col("prediction").cast("double")))


# --- cleaning every loaded dataset with its request's limit --------------------

def clean_loaded(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean each loaded dataset once for every cleaning job of its current request, with the job's limit.

    Accepted results are stored at the job's own path; rejected ones are only reported.
    """
    root = root or new_run_dir(spark, "clean_loaded")
    raw = samples(spark, data_dir)
    parts = F.regexp_extract("dataset", r"^([^/]+)/analysis-([^/]+)/loaded-([0-9]+)$", 0)
    counts = cleaning.clean_counts(raw, "dataset").filter(parts != "")
    counts = counts.select(
        "dataset", "rows_in", "rows_out",
        F.regexp_extract("dataset", r"^([^/]+)/", 1).alias("database_id"),
        F.regexp_extract("dataset", r"^[^/]+/analysis-([^/]+)/", 1).alias("analysis_id"),
        F.regexp_extract("dataset", r"loaded-([0-9]+)$", 1).cast("int").alias("load_step"))
    steps = steps_of(chosen_requests(valid_requests(playbooks(spark, data_dir))))
    cleaning_jobs = steps.filter(F.col("title") == "cleaning").select(
        "database_id", "analysis_id", F.col("parent_step").alias("load_step"), "step",
        F.col("max_shrink").alias("limit"))
    joined = counts.join(cleaning_jobs, on=["database_id", "analysis_id", "load_step"], how="left")
    shrink = cleaning.shrink_of(F.col("rows_in"), F.col("rows_out"))
    limit = F.col("limit")
    out_step = F.coalesce("step", F.lit(2))
    verdict = joined.select(
        "dataset", limit.alias("max_shrink"), F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"),
        F.concat("database_id", F.lit("/analysis-"), "analysis_id", F.lit("/cleaned-"),
                 out_step.cast("string")).alias("output_path"),
        F.when(limit.isNull() | (shrink <= limit), "written").otherwise("rejected").alias("status"))
    verdict = spark.read.parquet(write_step(verdict, root, "clean_verdicts"))
    accepted = verdict.filter(F.col("status") == "written").select("dataset", "output_path", "rows_out")
    cleaned = cleaning.clean_rows(raw).join(accepted.select("dataset", F.col("output_path").alias("_step_path")), "dataset")
    write_tables(cleaned, root, "_step_path", accepted.select(F.col("output_path").alias("_step_path")))
    docs = accepted.groupBy("output_path").agg(F.sum("rows_out").alias("_rows")).withColumn(
        "_location", F.concat(F.lit(f"{root.rstrip('/')}/"), "output_path"))
    append_lineage_frame(lineage_frame(docs, "output_path", "cleaned-data", None, "_location", "_rows"), root)
    return verdict


# --- uploads and requests ------------------------------------------------------

def orphan_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads no valid request loads, and loading requests with no uploaded file."""
    steps = steps_of(valid_requests(playbooks(spark, data_dir)))
    loading = steps.filter(F.col("title") == "data-load").select("database_id", "analysis_id").distinct()
    # copies of a line share its number, so uploads are counted without removing them first
    uploads = raw_lines(spark, data_dir).groupBy("object_key", "upload_id").agg(
        F.min("received_at").alias("uploaded_at"), F.count_distinct("line_no").alias("n_lines"))
    current = uploads.groupBy("object_key").agg(F.max(F.struct("uploaded_at", "upload_id", "n_lines")).alias("_current"))
    objects = current.select(
        "object_key", "_current.n_lines",
        F.regexp_extract("object_key", r"^([^/]+)/", 1).alias("database_id"),
        F.regexp_extract("object_key", r"^[^/]+/analysis-([^/]+)/raw/", 1).alias("analysis_id"))
    orphans = objects.join(loading, on=["database_id", "analysis_id"], how="left_anti").select(
        F.lit("upload_without_request").alias("kind"), "database_id", "analysis_id", "object_key",
        F.col("n_lines").cast("bigint"))
    uploaded = objects.select("database_id", "analysis_id").distinct()
    missing = loading.join(uploaded, on=["database_id", "analysis_id"], how="left_anti").select(
        F.lit("request_without_upload").alias("kind"), "database_id", "analysis_id",
        F.lit(None).cast("string").alias("object_key"), F.lit(0).cast("bigint").alias("n_lines"))
    return orphans.unionByName(missing)


def _done_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of current requests with ``done``: a record stored their path after the request."""
    chosen = chosen_requests(valid_requests(playbooks(spark, data_dir))).withColumn("_order", run_order())
    steps = steps_of(chosen).join(chosen.select("request_id", "received_at", "_order"), on="request_id")
    records = lineage_records(spark, data_dir).filter(F.col("minio_path").isNotNull()) \
        .select(F.col("minio_path").alias("output_path"), "inserted_at")
    done = (steps.filter(F.col("output_path").isNotNull())
            .join(records, on="output_path")
            .filter(F.col("inserted_at") >= F.col("received_at"))
            .select("request_id", "step").distinct().withColumn("done", F.lit(True)))
    return (steps.join(done, on=["request_id", "step"], how="left")
            .withColumn("done", F.coalesce(F.col("done"), F.lit(False)))
            .withColumn("position", F.array_position("_order", F.col("step")).cast("int")))


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of current analyses that still have to run: no output recorded since the request."""
    steps = _done_steps(spark, data_dir)
    parent = steps.select(F.col("request_id").alias("_r"), F.col("step").alias("_p"),
                          F.col("done").alias("parent_done"))
    joined = steps.join(parent, (steps.request_id == parent._r) & (steps.parent_step == parent._p), "left")
    pending = ((F.col("output_path").isNotNull() & ~F.col("done")) |
               ((F.col("title") == "visualize") & ~F.coalesce(F.col("parent_done"), F.lit(False))))
    return joined.filter(pending).select("database_id", "analysis_id", "step", "title", "position")


def progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current analysis: storing steps, how many have a recorded output, completeness."""
    steps = _done_steps(spark, data_dir)
    per = steps.groupBy("database_id", "analysis_id", "request_id").agg(
        F.count_if(F.col("output_path").isNotNull()).cast("int").alias("n_steps"),
        F.count_if(F.col("output_path").isNotNull() & F.col("done")).cast("int").alias("n_done"))
    records = lineage_records(spark, data_dir).filter(F.col("minio_path").isNotNull()).select(
        F.regexp_extract("minio_path", r"^([^/]+)/analysis-([^/]+)/", 1).alias("database_id"),
        F.regexp_extract("minio_path", r"^[^/]+/analysis-([^/]+)/", 1).alias("analysis_id"),
        "inserted_at").groupBy("database_id", "analysis_id").agg(F.max("inserted_at").alias("last_inserted_at"))
    return per.join(records, on=["database_id", "analysis_id"], how="left").select(
        "database_id", "analysis_id", "request_id", "n_steps", "n_done",
        (F.col("n_done") == F.col("n_steps")).alias("complete"), "last_inserted_at")


def _current_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps of current requests that store a dataset."""
    return steps_of(chosen_requests(valid_requests(playbooks(spark, data_dir)))).filter("output_path is not null")


def _stored_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each recorded dataset was last stored."""
    return (lineage_records(spark, data_dir).filter("minio_path is not null")
            .groupBy(F.col("minio_path").alias("output_path")).agg(F.max("inserted_at").alias("stored_at")))


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored datasets with a file of their analysis uploaded or replaced since."""
    files = up.current_uploads(raw_lines(spark, data_dir)).select(
        F.regexp_extract("object_key", "^([^/]+)/", 1).alias("database_id"),
        F.regexp_extract("object_key", "^[^/]+/analysis-([^/]+)/raw/", 1).alias("analysis_id"), "uploaded_at")
    return (_current_outputs(spark, data_dir).join(_stored_at(spark, data_dir), "output_path")
            .join(files, ["database_id", "analysis_id"]).filter("uploaded_at > stored_at")
            .groupBy("output_path", "title", "stored_at")
            .agg(F.count("*").alias("n_newer_files"), F.max("uploaded_at").alias("newest_upload_at")))


def outcome_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps reported as succeeded without a recorded dataset, and recorded ones never reported as succeeded."""
    return (_current_outputs(spark, data_dir)
            .join(job_outcomes(spark, data_dir).select("job_id", "outcome"), "job_id", "left")
            .join(_stored_at(spark, data_dir), "output_path", "left")
            .withColumns({"outcome": F.coalesce("outcome", F.lit("none")), "stored": F.col("stored_at").isNotNull()})
            .filter(F.col("stored") != (F.col("outcome") == "succeeded"))
            .select("database_id", "analysis_id", "step", "title", "job_id", "output_path", "outcome", "stored"))

"""Parsing and validating analysis requests (playbooks) from their JSON text.

The body is parsed once with ``try_parse_json`` into a VARIANT, so JSON
types are checked exactly with ``schema_of_variant``: a step number given
as a string or a fraction is a type error, not a silent cast.  Jobs stay an
array of structs in request order, so graph checks and the run order are
array expressions evaluated per request; validating or ordering requests
needs no shuffle, however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .algorithms import ALLOWED_ALGORITHMS

# The six step titles a playbook may use.
TITLES = ["data-load", "cleaning", "classification", "regression", "clustering", "visualize"]

# Output folder of each storing step title; visualize stores nothing.
FOLDERS = {
    "data-load": "loaded",
    "cleaning": "cleaned",
    "classification": "classified",
    "regression": "regressed",
    "clustering": "clustered",
}
MODEL_TITLES = list(ALLOWED_ALGORITHMS)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _kind(key: str) -> str:
    return f"schema_of_variant(variant_get(j, '$[\"{key}\"]'))"


_JOB = f"""named_struct(
    'pos', i + 1,
    'is_object', coalesce(startswith(schema_of_variant(j), 'OBJECT'), false),
    'id', try_variant_get(j, '$.id', 'bigint'),
    'id_ok', coalesce({_kind('id')} = 'BIGINT', false),
    'step', try_variant_get(j, '$.step', 'bigint'),
    'step_ok', coalesce({_kind('step')} = 'BIGINT', false),
    'from', try_variant_get(j, '$.from', 'bigint'),
    'from_ok', coalesce({_kind('from')} = 'BIGINT', false),
    'next', transform(try_variant_get(j, '$.next', 'array<variant>'),
                      x -> CASE WHEN schema_of_variant(x) = 'BIGINT' THEN try_variant_get(x, '$', 'bigint') END),
    'next_ok', coalesce(startswith({_kind('next')}, 'ARRAY'), false)
               AND try_variant_get(j, '$.next', 'array<variant>') IS NOT NULL,
    'title', try_variant_get(j, '$.title', 'string'),
    'title_ok', coalesce({_kind('title')} = 'STRING', false),
    'algorithm_type', {_kind('algorithm')},
    'algorithm_false', coalesce({_kind('algorithm')} = 'BOOLEAN'
                       AND NOT try_variant_get(j, '$.algorithm', 'boolean'), false),
    'algorithm', CASE WHEN {_kind('algorithm')} = 'STRING'
                      THEN try_variant_get(j, '$.algorithm', 'string')
                      ELSE to_json(variant_get(j, '$.algorithm')) END,
    'column_type', {_kind('column')},
    'column', CASE WHEN {_kind('column')} = 'STRING' THEN try_variant_get(j, '$.column', 'string')
                   ELSE to_json(variant_get(j, '$.column')) END,
    'shrink_type', {_kind('max-shrink')},
    'shrink_false', coalesce({_kind('max-shrink')} = 'BOOLEAN'
                    AND NOT try_variant_get(j, '$["max-shrink"]', 'boolean'), false),
    'max_shrink', CASE WHEN {_kind('max-shrink')} IN ('BIGINT', 'DOUBLE', 'FLOAT')
                         OR startswith({_kind('max-shrink')}, 'DECIMAL')
                       THEN try_variant_get(j, '$["max-shrink"]', 'double') END,
    'job_json', to_json(j)
)"""


def parse_requests(playbooks: DataFrame) -> DataFrame:
    """One row per request: typed namespace fields and an array of job structs."""
    parsed = playbooks.select("request_id", "received_at", "channel",
                              F.expr("try_parse_json(body)").alias("_v"))
    return parsed.select(
        "request_id", "received_at", "channel",
        F.expr("coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false)").alias("is_object"),
        F.expr("coalesce(schema_of_variant(variant_get(_v, '$[\"analysis-id\"]')) = 'STRING', false)")
        .alias("analysis_ok"),
        F.expr("try_variant_get(_v, '$[\"analysis-id\"]', 'string')").alias("analysis_raw"),
        F.expr("coalesce(schema_of_variant(variant_get(_v, '$[\"database-id\"]')) = 'STRING', false)")
        .alias("database_ok"),
        F.expr("try_variant_get(_v, '$[\"database-id\"]', 'string')").alias("database_raw"),
        F.expr("coalesce(startswith(schema_of_variant(variant_get(_v, '$.jobs')), 'ARRAY'), false)")
        .alias("jobs_ok"),
        F.expr(f"transform(try_variant_get(_v, '$.jobs', 'array<variant>'), (j, i) -> {_JOB})").alias("jobs"),
        F.expr("to_json(variant_get(_v, '$.metadata'))").alias("metadata_json"),
    ).withColumn("database_id", F.when(F.col("database_ok"), F.lower("database_raw"))) \
     .withColumn("analysis_id", F.when(F.col("analysis_ok"), F.lower("analysis_raw")))


def _algorithm_ok() -> str:
    checks = " OR ".join(
        f"(j.title = '{title}' AND j.algorithm IN ({_sql_list(names)}))"
        for title, names in ALLOWED_ALGORITHMS.items())
    return (f"(j.algorithm_type IS NULL OR j.algorithm_false OR "
            f"(j.algorithm_type = 'STRING' AND ({checks})))")


def _shrink_ok() -> str:
    number = ("(j.shrink_type IN ('BIGINT', 'DOUBLE', 'FLOAT') "
              "OR startswith(j.shrink_type, 'DECIMAL'))")
    return (f"(j.shrink_type IS NULL OR j.shrink_type = 'VOID' OR j.shrink_false OR "
            f"({number} AND j.max_shrink BETWEEN 0 AND 1))")


def _reachable() -> str:
    """Following ``from`` links from the job reaches a root within n hops."""
    parent = "try_element_at(transform(filter(js, c -> c.step = cur), c -> c.from), 1)"
    walk = (f"aggregate(sequence(1, size(js)), j.from, "
            f"(cur, k) -> CASE WHEN cur = 0 THEN 0 ELSE coalesce({parent}, -1) END)")
    return f"({walk} = 0)"


def quarantine_reason() -> Column:
    """The first rule a parsed request breaks, or null when it is valid.

    bad_json, missing_field, unknown_title, duplicate_step, bad_graph and
    bad_parameter, checked in that order.
    """
    fields_ok = "j.is_object AND j.id_ok AND j.step_ok AND j.from_ok AND j.next_ok AND j.title_ok"
    steps = "transform(js, j -> j.step)"
    children = "array_sort(transform(filter(js, c -> c.from = j.step), c -> c.step))"
    graph_bad = (f"exists(js, j -> j.from <> 0 AND NOT array_contains({steps}, j.from))"
                 f" OR exists(js, j -> array_sort(filter(j.next, x -> x IS NULL OR x <> 0)) <> {children})"
                 f" OR exists(js, j -> NOT {_reachable()})")
    model_titles = _sql_list(MODEL_TITLES)
    param_bad = (f"exists(js, j -> NOT {_shrink_ok()})"
                 f" OR exists(js, j -> j.title IN ({model_titles}) AND coalesce(j.column_type, '') <> 'STRING')"
                 f" OR exists(js, j -> NOT {_algorithm_ok()})")
    rules = f"""CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN NOT analysis_ok OR NOT database_ok OR NOT jobs_ok OR js IS NULL
             OR exists(js, j -> NOT ({fields_ok})) THEN 'missing_field'
        WHEN exists(js, j -> j.title NOT IN ({_sql_list(TITLES)})) THEN 'unknown_title'
        WHEN size(array_distinct({steps})) < size(js) THEN 'duplicate_step'
        WHEN {graph_bad} THEN 'bad_graph'
        WHEN {param_bad} THEN 'bad_parameter'
        END"""
    # the jobs array is bound once to ``js``: references inside lambdas would
    # otherwise re-evaluate the JSON parse for every element
    return F.expr(f"element_at(transform(array(jobs), js -> {rules}), 1)")


def output_path(database_id: Column, analysis_id: Column, title: Column, step: Column) -> Column:
    """``<db>/analysis-<id>/<folder>-<step>``; null for visualize."""
    folder = F.coalesce(*[F.when(title == t, F.lit(f)) for t, f in FOLDERS.items()], F.lit(None))
    return F.when(folder.isNotNull(),
                  F.concat(database_id, F.lit("/analysis-"), analysis_id, F.lit("/"), folder,
                           F.lit("-"), step.cast("string")))


def run_order() -> Column:
    """Steps of a valid request in run order: roots in listed order, depth first.

    A stack walk written as ``aggregate`` over the jobs array: each turn
    pops a step, appends it to the order and pushes its children so the
    first listed child is visited next.
    """
    roots = "reverse(transform(filter(js, j -> j.from = 0), j -> j.step))"
    kids = ("reverse(filter(coalesce(try_element_at(transform(filter(js, c -> c.step = "
            "element_at(s.stack, -1)), c -> c.next), 1), array()), x -> x <> 0))")
    step = (f"CASE WHEN size(s.stack) = 0 THEN s ELSE named_struct("
            f"'stack', concat(slice(s.stack, 1, size(s.stack) - 1), {kids}), "
            f"'order', concat(s.order, array(element_at(s.stack, -1)))) END")
    init = f"named_struct('stack', {roots}, 'order', cast(array() AS array<bigint>))"
    walk = f"aggregate(sequence(1, size(js)), {init}, (s, k) -> {step}).order"
    # bind the jobs array once (see quarantine_reason)
    return F.expr(f"element_at(transform(array(jobs), js -> {walk}), 1)")

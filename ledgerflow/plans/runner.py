"""Run a spec of named sources, ordered steps, checks and sinks.

A spec is plain data (JSON-friendly apart from optional callables):

``sources``   ``{name: source spec}`` read lazily (see ``sources.files.read_source``)
``input``     the source the steps start from
``profile``   profile the raw input (rows, columns, duplicates, NULLs per column)
``steps``     ordered list; each has ``op`` and a ``stage`` label used for metrics
``checks``    quality checks over the output, or with ``of: input`` over the raw input
``sinks``     where the output goes
``time_stages``  store the rows of every stage, so that each has a time of its own

By default the whole step chain is one lazy plan that runs with the first sink, and
only loading has a time. With ``time_stages`` the rows of each
stage are stored in the shared checkpoint folder and the next stage starts from
them. Either way row counts are collected with ``DataFrame.observe`` during the real
run, so metrics cost no extra pass. The spec is validated before any job starts,
and the caller owns the Spark session.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality
from ledgerflow.operators.aggregates import aggregate_grouped
from ledgerflow.operators.cleaning import clean, filter_valid_orders
from ledgerflow.operators.enrichment import derive, enrich
from ledgerflow.operators.joins import apply_joins
from ledgerflow.operators.windows import apply_windows
from ledgerflow.sinks import files as file_sinks
from ledgerflow.sources.files import read_source

STEP_OPS = {"clean", "derive", "enrich", "filter", "join", "window", "aggregate", "select", "sql", "transform", "valid_orders"}
DEFAULT_STAGE = {
    "clean": "clean", "filter": "clean", "valid_orders": "clean", "transform": "clean",
    "derive": "enrich", "enrich": "enrich", "join": "enrich", "window": "enrich", "select": "enrich", "sql": "enrich",
    "aggregate": "aggregate",
}
SINK_TYPES = {"parquet", "csv", "json", "jdbc"}
CHECK_TYPES = {"completeness", "null_tolerance", "range", "format", "reference", "null_profile", "table_profile"}


@dataclass
class StageMetric:
    stage: str
    input_records: int
    output_records: int
    duration_seconds: float | None

    def as_row(self, run_id: str) -> dict:
        filtered = self.input_records - self.output_records
        return {
            "run_id": run_id,
            "stage": self.stage,
            "input_records": self.input_records,
            "output_records": self.output_records,
            "records_filtered": filtered,
            "filter_percentage": (100.0 * filtered / self.input_records) if self.input_records else None,
            "duration_seconds": self.duration_seconds,
            "rows_per_second": (self.input_records / self.duration_seconds) if self.duration_seconds else None,
        }


@dataclass
class RunResult:
    status: str
    run_id: str
    outputs: dict = field(default_factory=dict)
    raw_profile: list = field(default_factory=list)
    output_profile: list = field(default_factory=list)
    checks: list = field(default_factory=list)
    metrics: list = field(default_factory=list)
    profile_seconds: float | None = None
    error: BaseException | None = None

    def report(self) -> dict:
        out = {"status": self.status, "run_id": self.run_id, "outputs": dict(self.outputs)}
        if self.error is not None:
            out["error"] = f"{type(self.error).__name__}: {self.error}"
        else:
            out["raw_profile"] = self.raw_profile
            out["output_profile"] = self.output_profile
            out["checks"] = self.checks
        return out

    def table(self, spark: SparkSession) -> DataFrame:
        """The report as rows, one per figure: the raw profile, the checks, and records and time per stage.

        A failed run has one row with its error message.
        """
        if self.error is not None:
            return spark.createDataFrame([(None, None, None, None, None, self.status, str(self.error))], REPORT_SCHEMA)
        rows = [("quality", r["column_name"], r["metric"], r["value"], None) for r in self.raw_profile]
        for check in self.checks:
            for r in check["rows"]:
                item = r.get("rule_name") or r.get("column_name") or r.get("table_name")
                rows += [("check", item, f"{check['check']} {k}", v, None) for k, v in r.items() if isinstance(v, (bool, int, float))]
        if self.metrics:
            extract, *steps, load = self.metrics
            times = [m["duration_seconds"] for m in steps if m["duration_seconds"] is not None]
            rows += [
                ("performance", "extraction", "record_count", extract["output_records"], extract["duration_seconds"]),
                ("performance", "quality_check", "record_count", None, self.profile_seconds),
                ("performance", "transformation", "record_count", load["input_records"], sum(times) if times else None),
                ("performance", "loading", "record_count", load["output_records"], load["duration_seconds"]),
            ]
        figures = [(s, i, m, None if v is None else float(v), t, self.status, None) for s, i, m, v, t in rows]
        return spark.createDataFrame(figures, REPORT_SCHEMA)


REPORT_SCHEMA = "section STRING, item STRING, metric STRING, value DOUBLE, duration_seconds DOUBLE, status STRING, error STRING"

METRICS_SCHEMA = (
    "run_id STRING, stage STRING, input_records BIGINT, output_records BIGINT, records_filtered BIGINT, "
    "filter_percentage DOUBLE, duration_seconds DOUBLE, rows_per_second DOUBLE"
)


def validate_spec(spec: Mapping) -> None:
    """Reject unknown step, check and sink types and dangling source names up front."""
    sources = spec.get("sources") or {}
    if spec.get("input") not in sources:
        raise ValueError(f"input {spec.get('input')!r} is not a named source")
    for step in spec.get("steps") or []:
        if step.get("op") not in STEP_OPS:
            raise ValueError(f"unknown step {step.get('op')!r}")
        for rule in step.get("joins") or (step.get("rules") or {} if step["op"] == "enrich" else {}).get("joins") or []:
            if isinstance(rule.get("reference"), str) and rule["reference"] not in sources:
                raise ValueError(f"join reference {rule['reference']!r} is not a named source")
    for check in spec.get("checks") or []:
        if check.get("type") not in CHECK_TYPES:
            raise ValueError(f"unknown check {check.get('type')!r}")
        if check.get("of", "output") not in ("input", "output"):
            raise ValueError(f"a check is of input or output, not {check['of']!r}")
        for rule in (check.get("rules") or {}).values() if check["type"] == "reference" else ():
            if rule["reference"] not in sources:
                raise ValueError(f"check reference {rule['reference']!r} is not a named source")
    sinks = spec.get("sinks") or []
    for sink in sinks:
        if sink.get("type") not in SINK_TYPES:
            raise ValueError(f"unknown sink {sink.get('type')!r}")
        if sink.get("mode", "overwrite") not in file_sinks.WRITE_MODES:
            raise ValueError(f"unknown write mode {sink.get('mode')!r}")


def _resolved(joins, frames: Mapping[str, DataFrame]) -> list[dict]:
    """Join rules with the named sources in place of their names."""
    return [{**rule, "reference": frames.get(rule["reference"]) if isinstance(rule["reference"], str) else rule["reference"]} for rule in joins or []]


def apply_step(spark: SparkSession, df: DataFrame, step: Mapping, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One step of the plan; none of them starts a job."""
    op = step["op"]
    if op == "clean":
        return clean(df, step.get("rules") or {})
    if op == "derive":
        return derive(df, step.get("columns") or {})
    if op == "enrich":
        rules = dict(step.get("rules") or {})
        rules["joins"] = _resolved(rules.get("joins"), frames)
        return enrich(df, rules)
    if op == "filter":
        cond = step["condition"]
        return df.where(F.expr(cond) if isinstance(cond, str) else cond)
    if op == "valid_orders":
        return filter_valid_orders(df, step.get("amount", "total_amount"), step.get("customer", "customer_id"))
    if op == "join":
        return apply_joins(df, _resolved(step.get("joins"), frames))
    if op == "window":
        return apply_windows(df, step.get("rules") or [])
    if op == "aggregate":
        return aggregate_grouped(df, step)
    if op == "select":
        return df.select(*[F.expr(c) if isinstance(c, str) else c for c in step["columns"]])
    if op == "sql":
        view = f"step_input_{uuid.uuid4().hex[:8]}"
        df.createOrReplaceTempView(view)
        return spark.sql(step["query"].replace("{input}", view), args=step.get("args"))
    if op == "transform":
        return df.transform(step["function"])
    raise ValueError(f"unknown step {op!r}")


def write_sink(df: DataFrame, sink: Mapping) -> None:
    """Write ``df`` where and how a sink of a spec says."""
    kind = sink["type"]
    mode = sink.get("mode", "overwrite")
    if kind == "parquet":
        file_sinks.write_parquet(df, sink["path"], sink.get("partition_by"), mode, sink.get("compression", "snappy"),
                                 sink.get("dynamic_overwrite", False), sink.get("rebalance", True))
    elif kind == "csv":
        file_sinks.write_csv(df, sink["path"], sink.get("header", True), sink.get("delimiter", ","),
                             sink.get("partition_by"), sink.get("single_file", False), mode, sink.get("rebalance", True))
    elif kind == "json":
        file_sinks.write_json(df, sink["path"], mode, sink.get("partition_by"))
    elif kind == "jdbc":
        from ledgerflow.sinks.jdbc import write_jdbc

        write_jdbc(df, sink["url"], sink["table"], mode, sink.get("batch_size", 10_000),
                   sink.get("max_connections", 4), sink.get("user_var"), sink.get("password_var"))


def _written(spark: SparkSession, sinks, df: DataFrame) -> DataFrame:
    """The output as stored by the first overwriting Parquet or JSON sink, else the plan
    itself (an appending sink also holds earlier runs)."""
    for sink in sinks:
        if sink.get("mode", "overwrite") != "overwrite" or sink.get("dynamic_overwrite"):
            continue
        if sink["type"] == "parquet":
            return spark.read.schema(df.schema).parquet(sink["path"])
        if sink["type"] == "json":
            return spark.read.schema(df.schema).json(sink["path"])
    return df


def _profile_rows(df: DataFrame, name: str) -> list[dict]:
    """Rows, columns, duplicates and NULLs per column, in one grouped pass."""
    cols = df.columns
    nulls_of = {f"_n{i}": F.col(c).isNull() for i, c in enumerate(cols)}
    agg = quality.grouped_profile(df, nulls_of).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        *[F.coalesce(F.sum(F.when(F.col(n), F.col("_n"))), F.lit(0)).alias(n) for n in nulls_of],
    ).collect()[0]
    rows = int(agg["_rows"])
    out = [{"table_name": name, "metric": "total_rows", "column_name": "", "value": rows},
           {"table_name": name, "metric": "total_columns", "column_name": "", "value": len(cols)},
           {"table_name": name, "metric": "duplicate_rows", "column_name": "", "value": rows - int(agg["_distinct"])}]
    for i, c in enumerate(cols):
        nulls = int(agg[f"_n{i}"])
        out.append({"table_name": name, "metric": "null_count", "column_name": c, "value": nulls})
        out.append({"table_name": name, "metric": "null_percentage", "column_name": c,
                    "value": (20000 * nulls + rows) // (2 * rows) / 100.0 if rows else None})
    return out


def _run_check(df: DataFrame, check: Mapping, frames: Mapping[str, DataFrame]) -> DataFrame:
    kind = check["type"]
    if kind == "completeness":
        return quality.completeness(df, check["columns"], check.get("threshold", quality.COMPLETENESS_THRESHOLD))
    if kind == "null_tolerance":
        return quality.null_tolerance(df, check["limits"])
    if kind == "range":
        return quality.range_accuracy(df, check["rules"], check.get("threshold", quality.ACCURACY_THRESHOLD))
    if kind == "format":
        return quality.format_checks(df, check["patterns"], check.get("threshold", quality.ACCURACY_THRESHOLD))
    if kind == "reference":
        rules = {name: (r["foreign_key"], frames[r["reference"]], r["primary_key"]) for name, r in check["rules"].items()}
        return quality.referential_integrity_rules(df, rules, check.get("threshold", quality.CONSISTENCY_THRESHOLD))
    if kind == "null_profile":
        return quality.null_profile(df)
    return quality.table_profile(df, check.get("name", "output"))


class _Counted:
    """Counts the rows that pass a point of the plan while a job runs."""

    def __init__(self, label: str):
        self.observation = Observation(f"{label}_{uuid.uuid4().hex[:6]}")

    def on(self, df: DataFrame) -> DataFrame:
        return df.observe(self.observation, F.count(F.lit(1)).alias("rows"))

    @property
    def rows(self) -> int:
        return int(self.observation.get["rows"])


def _stages(steps) -> list[tuple[str, list[Mapping]]]:
    """Neighbouring steps with the same stage label."""
    named = [(step.get("stage") or DEFAULT_STAGE[step["op"]], step) for step in steps or []]
    return [(stage, [step for _, step in group]) for stage, group in itertools.groupby(named, key=lambda x: x[0])]


def run_spec(spark: SparkSession, spec: Mapping, metrics_path: str | None = None, report_path: str | None = None) -> RunResult:
    """Run one spec end to end and report status, profiles, checks and stage metrics.

    A failure is reported with its exception rather than raised, and the
    session is left running for the caller. Stage metrics are appended to the
    table at ``metrics_path``, the report of a run that ended, well or not, to ``report_path``.
    """
    validate_spec(spec)
    result = RunResult(status="running", run_id=spec.get("run_id") or uuid.uuid4().hex)
    try:
        _run(spark, spec, result)
        if metrics_path:
            spark.createDataFrame(result.metrics, METRICS_SCHEMA).write.mode("append").parquet(metrics_path)
        result.status = "success"
    except Exception as exc:
        result.status = "failed"
        result.error = exc
    if report_path:
        result.table(spark).withColumn("run_id", F.lit(result.run_id)).write.mode("append").parquet(report_path)
    return result


def _run(spark: SparkSession, spec: Mapping, result: RunResult) -> None:
    timed = spec.get("time_stages", False)

    def stored(df: DataFrame) -> tuple[DataFrame, float | None]:
        """The rows of a finished stage and the time that it took, if stages are timed."""
        if not timed:
            return df, None
        start = time.perf_counter()
        return df.checkpoint(), time.perf_counter() - start

    frames = {name: read_source(spark, {"name": name, **s}) for name, s in spec["sources"].items()}
    extracted = _Counted("extract")
    raw, extract_seconds = stored(extracted.on(frames[spec["input"]]))
    if spec.get("profile", True):
        start = time.perf_counter()
        result.raw_profile = _profile_rows(raw if timed else frames[spec["input"]], spec["input"])
        result.profile_seconds = time.perf_counter() - start

    df, counted = raw, []
    for stage, steps in _stages(spec.get("steps")):
        for step in steps:
            df = apply_step(spark, df, step, frames)
        counter = _Counted(stage)
        df, seconds = stored(counter.on(df))
        counted.append((stage, counter, seconds))

    sinks = spec.get("sinks") or []
    shared = len(sinks) > 1 and not timed
    if shared:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    start = time.perf_counter()
    for sink in sinks:
        write_sink(df, sink)
        result.outputs[sink.get("name", sink.get("path", sink.get("table")))] = sink.get("path", sink.get("table"))
    load_seconds = time.perf_counter() - start

    if sinks or timed:
        rows = extracted.rows
        metrics = [StageMetric("extract", rows, rows, extract_seconds)]
        for stage, counter, seconds in counted:
            metrics.append(StageMetric(stage, rows, counter.rows, seconds))
            rows = counter.rows
        metrics.append(StageMetric("load", rows, rows, load_seconds))
        result.metrics = [m.as_row(result.run_id) for m in metrics]

    # Checks read what the first file sink wrote rather than recomputing the steps.
    checked = _written(spark, sinks, df)
    for check in spec.get("checks") or []:
        of = raw if check.get("of") == "input" else checked
        result.checks.append({"check": check["type"], "rows": [r.asDict() for r in _run_check(of, check, frames).collect()]})
    if spec.get("profile_output"):
        result.output_profile = _profile_rows(checked, "output")
    if shared:
        df.unpersist()

"""ETL run history: per-run summaries and health alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_summary(run_log: DataFrame) -> DataFrame:
    """Per run: records extracted, mean quality score (NULL scores count as 0) and
    total duration (NULL durations count as 0). Exact repeated rows count once."""
    d = run_log.dropDuplicates()
    is_quality = F.col("stage_kind") == "data_quality"
    return d.groupBy("run_id").agg(
        F.first("pipeline", ignorenulls=True).alias("pipeline"),
        F.first("run_status", ignorenulls=True).alias("run_status"),
        F.to_date(F.min("started_at")).alias("run_date"),
        F.coalesce(F.sum(F.when(F.col("stage_kind") == "extraction", F.col("record_count"))), F.lit(0))
        .cast("long").alias("total_records_processed"),
        F.avg(F.when(is_quality, F.coalesce(F.col("quality_score"), F.lit(0.0)))).alias("average_quality_score"),
        F.sum(F.coalesce(F.col("duration_seconds"), F.lit(0.0))).alias("total_pipeline_duration"),
    )


ALERTS = (
    # (alert type, severity)
    ("PERFORMANCE_ALERT", "HIGH"),
    ("QUALITY_ALERT", "CRITICAL"),
    ("DATA_VOLUME_ALERT", "MEDIUM"),
)


def run_health_alerts(
    summary: DataFrame,
    max_processing_time: float = 3600.0,
    min_quality_score: float = 95.0,
    expected_record_count: int = 0,
) -> DataFrame:
    """Up to three alerts per run; all comparisons strict. No volume alert without a
    positive expected count; no quality alert for a run without a score."""
    dur = F.col("total_pipeline_duration")
    score = F.col("average_quality_score")
    recs = F.col("total_records_processed").cast("double")
    conds = [
        (dur > F.lit(float(max_processing_time)), dur),
        (score < F.lit(float(min_quality_score)), score),
        (
            F.lit(expected_record_count > 0)
            & (F.abs(recs - F.lit(float(expected_record_count))) / F.lit(float(max(expected_record_count, 1))) > 0.1),
            recs,
        ),
    ]
    alerts = F.filter(
        F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.struct(
                F.lit(kind).alias("alert_type"), F.lit(sev).alias("severity"), val.cast("double").alias("observed")
            ))
            for (kind, sev), (cond, val) in zip(ALERTS, conds)
        ]),
        lambda x: x.isNotNull(),
    )
    return summary.select("run_id", "pipeline", F.inline(alerts))

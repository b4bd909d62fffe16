"""Job results, run reports and metric collection."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from piptide.functions.sql import aggregate
from piptide.sources import files
from piptide.sources.tables import write_table

log = logging.getLogger("piptide")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and fixed-size report. Per-pair and per-day metrics are written as tables instead."""

    table: DataFrame
    report: dict[str, Any]

    @property
    def succeeded(self) -> bool:
        return self.report["status"] == "ok"


def finish_job(job: str, output: str, table: DataFrame, /, **metrics: Any) -> JobResult:
    """Log the report and write it to report.json in the output folder."""
    report = {"job": job, "status": "ok", **metrics}
    files.write_json(table.sparkSession, f"{output}/report.json", report)
    log.info("%s", report)
    return JobResult(table, report)


def skip_job(job: str, status: str, table: DataFrame, /, **metrics: Any) -> JobResult:
    """Report that the job had nothing to process. Nothing is written, so any existing output is preserved."""
    report = {"job": job, "status": status, **metrics}
    log.warning("%s", report)
    return JobResult(table, report)


def compute_metrics(df: DataFrame, /, **metric_exprs: str) -> dict[str, Any]:
    """Compute aggregates over the whole DataFrame in a separate pass."""
    return aggregate(df, **metric_exprs).collect()[0].asDict()


def observe_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that collects the metrics during the first action on the returned DataFrame."""
    observation = Observation()
    columns = (F.expr(f"{expr} AS `{name}`") for name, expr in metric_exprs.items())
    return df.observe(observation, *columns), observation


def write_with_metrics(
    df: DataFrame, path: str, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a table and collect its metrics in the same pass."""
    df, observation = observe_metrics(df, **metric_exprs)
    return write_table(df, path), observation.get

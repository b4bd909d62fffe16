"""Jobs that ingest prices from raw payloads and CSV files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import extend
from piptide.operators import bars as price_bars
from piptide.operators.partitioning import rebalance_scan
from piptide.plans.reporting import JobResult, finish_job, write_with_metrics
from piptide.sources import schemas
from piptide.sources.payloads import accepted, audit, parse_payloads, rejected
from piptide.sources.price_files import read_price_files
from piptide.sources.tables import TableSource, read_table, write_partitioned
from piptide.sources.versioned import VersionedTable, partition_by_quarter
from piptide.sources.workspace import cached


@contextmanager
def screened(
    spark: SparkSession, payloads: TableSource, output: str
) -> Iterator[tuple[DataFrame, dict]]:
    """Parse and cache the payloads, and write the rejected ones, with reason and body, to `quarantine`."""
    raw_payloads = read_table(
        spark,
        payloads,
        schemas.PRICE_PAYLOADS,
        ("payload_id", "pair", "fetched_at", "body"),
    )
    with cached(parse_payloads(rebalance_scan(raw_payloads))) as parsed:
        _, validation_metrics = write_with_metrics(
            rejected(parsed), f"{output}/quarantine", rejected_payloads="count(*)"
        )
        yield parsed, validation_metrics


def ingest_payloads(
    spark: SparkSession, payloads: TableSource, output: str
) -> JobResult:
    """Write each pair's latest valid series, sorted by date, to its partition of `bars` (e.g. pair_name=EUR_USD).

    A rerun overwrites only the partitions of pairs with a valid payload. Row counts are written to `rows_per_pair`.
    """
    with screened(spark, payloads, output) as (parsed, validation_metrics):
        series = extend(
            price_bars.get_latest_series(accepted(parsed)),
            pair_name="replace(pair, '/', '_')",
        )
        sorted_series = series.sortWithinPartitions("pair_name", "pair", "bar_date")
        table = write_partitioned(
            sorted_series, f"{output}/bars", "pair_name", keep_others=True
        )
        counts_per_pair = price_bars.count_latest_series_bars(
            accepted(parsed)
        ).withColumnRenamed("bars", "written")
        metric_exprs = {"pairs": "count(*)", "bars": "coalesce(sum(written), 0)"}
        _, totals = write_with_metrics(
            counts_per_pair, f"{output}/rows_per_pair", **metric_exprs
        )
    return finish_job(
        "ingest_payloads",
        output,
        table.drop("pair_name"),
        **totals,
        **validation_metrics,
    )


def audit_payloads(
    spark: SparkSession, payloads: TableSource, output: str
) -> JobResult:
    """Write every payload's status to `audit`, so that pairs with rejected payloads can be refetched."""
    with screened(spark, payloads, output) as (parsed, validation_metrics):
        table, totals = write_with_metrics(
            audit(parsed), f"{output}/audit", payloads="count(*)"
        )
    return finish_job("audit_payloads", output, table, **totals, **validation_metrics)


def open_price_history(spark: SparkSession, output: str) -> VersionedTable:
    """Open the table maintained by `merge_payloads`, which has one row per pair and day."""
    return VersionedTable(
        spark,
        f"{output}/history",
        schemas.PRICE_HISTORY,
        partition_by_quarter("bar_date"),
        "pair",
    )


def merge_payloads(
    spark: SparkSession,
    payloads: TableSource,
    output: str,
    initial_bars: TableSource | None = None,
) -> JobResult:
    """Upsert payloads into `history`: insert new days and pairs, and update revised bars. No rows are deleted.

    The first run can seed the history from `initial_bars`. An interrupted merge leaves the previous version intact.
    """
    history = open_price_history(spark, output)
    if initial_bars is not None and history.version == 0:
        history.replace(
            price_bars.to_price_history(read_table(spark, initial_bars, schemas.BARS))
        )
    with screened(spark, payloads, output) as (parsed, validation_metrics):
        updates = price_bars.get_latest_deliveries(
            price_bars.explode_payload_bars(accepted(parsed))
        )
        history.merge(updates, price_bars.apply_updates)
    return finish_job(
        "merge_payloads",
        output,
        history.read(),
        version=history.version,
        **validation_metrics,
    )


def load_price_files(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Load per-pair CSV files of any layout into the `bars` table."""
    metric_exprs = {
        "bars": "count(*)",
        "first_date": "min(bar_date)",
        "last_date": "max(bar_date)",
    }
    table, totals = write_with_metrics(
        read_price_files(spark, folder), f"{output}/bars", **metric_exprs
    )
    return finish_job("load_price_files", output, table, **totals)

"""Streaming jobs for incoming prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import StreamingQuery

from piptide.functions.dates import date_sequence
from piptide.functions.sql import aggregate, extend, project
from piptide.operators import series_state
from piptide.operators.bars import (
    explode_payload_bars,
    deduplicate_bars,
    get_latest_deliveries,
    filter_valid_bars,
)
from piptide.operators.indicators import with_bollinger_band, with_smoothed_indicators
from piptide.operators.partitioning import rebalance_scan
from piptide.sources.payloads import accepted, parse_payloads, rejected
from piptide.sources.schemas import BAR_KEY, BARS, PRICE_COLUMNS
from piptide.sources.tables import write_table
from piptide.sources.versioned import (
    VersionedTable,
    partition_by_hash,
    partition_by_quarter,
)
from piptide.sources.workspace import cached
from piptide.streaming.runtime import start_foreach_batch

CURRENT_INDICATOR_COLUMNS = ("close", "rsi", "macd", "macd_signal", "atr", "bb_pos")
# Monthly snapshots (the first state of each month) retained per pair, for rollback when a bar arrives late.
SNAPSHOT_MONTHS = 6
_RESUME_STATE_COLUMNS = ("bar_date", "bars", "carried", "recent")


def bar_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of `maintain_bars`."""
    schema = f"{BARS.toDDL()}, payload_id BIGINT, deliveries BIGINT, fetched_at TIMESTAMP_NTZ"
    return VersionedTable(
        spark, f"{output}/bars", schema, partition_by_quarter("bar_date"), "pair"
    )


def maintain_bars(
    payloads: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the most recently fetched prices per pair and day into `bars`, regardless of payload arrival order.

    Rejected payloads are written to `quarantine`.
    """
    table = bar_table(payloads.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_payloads(rebalance_scan(batch_df))) as parsed:
            write_table(rejected(parsed), f"{output}/quarantine/batch={batch_id}")
            incoming_bars = explode_payload_bars(accepted(parsed))
            table.merge(
                incoming_bars,
                lambda existing, updates: get_latest_deliveries(
                    existing.unionByName(updates)
                ),
                batch_id,
            )

    return start_foreach_batch(payloads, upsert_batch, output, interval)


def _indicator_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = StructType.fromDDL(
        f"{series_state.state_schema(PRICE_COLUMNS, CURRENT_INDICATOR_COLUMNS)}, days ARRAY<DATE>"
    )
    schema.add(
        "snapshots",
        ArrayType(StructType([schema[name] for name in _RESUME_STATE_COLUMNS])),
    )
    return VersionedTable(
        spark, f"{output}/indicators", schema, partition_by_hash("pair")
    )


def current_indicators(spark: SparkSession, output: str) -> DataFrame:
    """Read each pair's bar count and latest indicator values from the output of `maintain_indicators`."""
    return project(
        _indicator_table(spark, output).read(),
        "pair",
        "bars",
        "bar_date",
        *CURRENT_INDICATOR_COLUMNS,
    )


def _find_restart_points(new_bars: DataFrame, state: DataFrame) -> DataFrame:
    """For each pair with new bars, return all its `days`, its still-valid `snapshots` and the state to `start` from."""
    new_dates = aggregate(
        new_bars, "pair", since="min(bar_date)", new_days="collect_list(bar_date)"
    )
    joined = extend(
        new_dates.join(state, "pair", "left"),
        sound="filter(snapshots, kept -> kept.bar_date < since)",
    )
    return project(
        joined,
        "pair",
        days="concat(coalesce(days, array()), new_days)",
        snapshots="coalesce(sound, array())",
        is_late="(since < bar_date) IS TRUE",
        start=f"if(bar_date < since, struct({', '.join(_RESUME_STATE_COLUMNS)}), try_element_at(sound, -1))",
    )


def _read_bars_to_replay(history: VersionedTable, late_pairs: DataFrame) -> DataFrame:
    """Read the stored bars after each late pair's `start`, pruning quarters before the earliest start."""
    date_bounds = {
        "first": "min(coalesce(start.bar_date, array_min(days)))",
        "last": "max(array_max(days))",
    }
    replay_dates = project(
        aggregate(late_pairs, **date_bounds),
        bar_date=f"explode({date_sequence('first', 'last')})",
    )
    stored_bars = history.read_near(replay_dates).join(
        project(late_pairs, "pair", resumed="start.bar_date"), "pair"
    )
    return stored_bars.filter("(bar_date <= resumed) IS NOT TRUE").drop("resumed")


def maintain_indicators(
    bars: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each pair's current indicators in `indicators`.

    Each pair's state tracks its processed dates, so duplicate bars are dropped without reading history. New bars update
    the state incrementally. A late bar rolls its pair back to the last monthly snapshot before it, and only subsequent
    bars are replayed from `history`, which is partitioned by quarter. A bar older than all snapshots triggers a full
    recompute of its pair.
    """
    spark = bars.sparkSession
    table = _indicator_table(spark, output)
    history = VersionedTable(
        spark, f"{output}/history", BARS, partition_by_quarter("bar_date"), "pair"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        state = table.read()
        bars_by_pair = aggregate(
            filter_valid_bars(batch_df),
            "pair",
            new=f"collect_list(struct(bar_date, {', '.join(PRICE_COLUMNS)}))",
        )
        new_bars_expr = (
            "inline(filter(new, bar -> array_contains(days, bar.bar_date) IS NOT TRUE))"
        )
        with (
            cached(
                project(bars_by_pair.join(state, "pair", "left"), "pair", new_bars_expr)
            ) as new_bars,
            cached(_find_restart_points(new_bars, state)) as restart_points,
        ):
            updated_state = compute_updated_state(new_bars, restart_points).select(
                state.columns
            )
            history.upsert(new_bars, BAR_KEY, batch_id)
            table.upsert(updated_state, ["pair"], batch_id)

    def compute_updated_state(
        new_bars: DataFrame, restart_points: DataFrame
    ) -> DataFrame:
        pending_bars = deduplicate_bars(
            new_bars.unionByName(
                _read_bars_to_replay(history, restart_points.filter("is_late"))
            )
        )
        initial_state = project(
            restart_points.filter("start IS NOT NULL"), "pair", "start.*"
        )
        series = series_state.resume_series(
            series_state.union_with_state(initial_state, pending_bars)
        )
        updated_state = series_state.build_state(
            with_smoothed_indicators(with_bollinger_band(series)),
            PRICE_COLUMNS,
            CURRENT_INDICATOR_COLUMNS,
        )
        has_month_snapshot = (
            "exists(snapshots, kept -> kept.bar_date >= trunc(bar_date, 'month'))"
        )
        recent_snapshots = (
            f"filter(snapshots, (kept, n) -> size(snapshots) - n < {SNAPSHOT_MONTHS})"
        )
        snapshots = f"if({has_month_snapshot}, snapshots, concat({recent_snapshots}, array(struct({', '.join(_RESUME_STATE_COLUMNS)}))))"
        return extend(updated_state.join(restart_points, "pair"), snapshots=snapshots)

    return start_foreach_batch(bars, process_batch, output, interval)

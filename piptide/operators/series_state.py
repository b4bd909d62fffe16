"""Per-pair state for updating indicators incrementally without rereading the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from piptide.functions.sql import aggregate, extend, project
from piptide.operators.bars import BY_DATE, FULL_SERIES_WINDOW
from piptide.operators.indicators import LONG_WINDOW, SMOOTHING_STATE, with_bar_index
from piptide.operators.partitioning import repartition_by_keys

# The latest row plus the lookback rows that its rolling windows need.
RECENT_ROWS = LONG_WINDOW + 1


def _double_fields(names: Sequence[str]) -> list[str]:
    return [f"{name} DOUBLE" for name in names]


def state_schema(value_cols: Sequence[str], latest_cols: Sequence[str] = ()) -> str:
    """Return the DDL schema that `build_state` produces for the same columns."""
    recent_field = (
        f"recent ARRAY<STRUCT<bar_date DATE, {', '.join(_double_fields(value_cols))}>>"
    )
    carried_field = f"carried STRUCT<{', '.join(_double_fields(SMOOTHING_STATE))}>"
    return ", ".join(
        [
            "pair STRING",
            "bars BIGINT",
            "bar_date DATE",
            *_double_fields(latest_cols),
            carried_field,
            recent_field,
        ]
    )


def _build_states(
    recent_df: DataFrame,
    value_cols: Sequence[str],
    latest_cols: Sequence[str],
    *keys: str,
) -> DataFrame:
    latest_fields = [
        "bar_index + 1L AS bars",
        "bar_date",
        *latest_cols,
        f"struct({', '.join(SMOOTHING_STATE)}) AS carried",
    ]
    states_df = aggregate(
        recent_df,
        *keys,
        newest=f"max_by(struct({', '.join(latest_fields)}), bar_index)",
        recent=f"sort_array(collect_list(struct(bar_date, {', '.join(value_cols)})))",
    )
    return project(states_df, "pair", "newest.*", "recent")


def build_state(
    df: DataFrame, value_cols: Sequence[str], latest_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one state row per pair from rows with smoothed indicators.

    The state holds the bar count, the latest bar's date and `latest_cols`, the smoothed sums, and the `value_cols`
    of the most recent rows.
    """
    recent_df = extend(
        df, far_ahead=f"lead(bar_date, {RECENT_ROWS}) OVER ({BY_DATE})"
    ).filter("far_ahead IS NULL")
    return _build_states(recent_df, value_cols, latest_cols, "pair")


def build_state_snapshots(
    df: DataFrame, condition: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the state that `build_state` would produce as of each row matching `condition`."""
    marked_df = extend(
        df,
        marks=f"collect_list(if({condition}, bar_index, NULL)) OVER ({FULL_SERIES_WINDOW})",
    )
    snapshot_indexes = f"explode(filter(marks, mark -> mark - bar_index BETWEEN 0 AND {RECENT_ROWS - 1}))"
    return _build_states(
        extend(marked_df, mark=snapshot_indexes), value_cols, (), "pair", "mark"
    )


def union_with_state(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union the state's recent rows, flagged as `replayed`, with incoming rows and repartition by pair.

    `settled` flags all stored rows except each pair's last; `stale` flags incoming rows dated on or before that row.
    """
    stored_df = project(
        project(
            state_df,
            "pair",
            "bars",
            "carried",
            "size(recent) AS kept",
            "posexplode(recent) AS (n, bar)",
        ),
        "pair",
        "bar.*",
        settled="n < kept - 1",
        replayed="true",
        forgotten="int(bars - kept)",
        carried="if(n = kept - 1, carried, NULL)",
    )
    new_df = extend(incoming_df, settled="false", replayed="false", forgotten="0")
    union_df = repartition_by_keys(
        stored_df.unionByName(new_df, allowMissingColumns=True), "pair"
    )
    last_stored_date = f"max(if(replayed, bar_date, NULL)) OVER ({FULL_SERIES_WINDOW})"
    return extend(
        union_df, stale=f"NOT replayed AND (bar_date <= {last_stored_date}) IS TRUE"
    )


def resume_series(df: DataFrame) -> DataFrame:
    """Drop stale rows from `union_with_state` output and continue `bar_index`. Pairs without state start at 0.

    From the last stored row onwards, indicators computed on the result match a full recomputation. The `settled`
    rows only provide lookback history.
    """
    offset = f"first(forgotten) OVER ({BY_DATE} ROWS UNBOUNDED PRECEDING)"
    return extend(
        with_bar_index(df.filter("NOT stale")), bar_index=f"bar_index + {offset}"
    )

"""Incremental jobs that keep the feature table equal to a full rebuild as bars, revisions and scores arrive in any order.

Each changed pair is recomputed from its last snapshot before the change, which for in-order bars is its latest row.
New scores are added to the stored daily sums. Reads of bars, scores, snapshots and features are pruned to the quarterly
partitions that the batch can affect. The feature table is written first and the received bars and scores last, so an
interrupted run leaves a readable table and is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from piptide.functions.classes import LABEL_THRESHOLD
from piptide.functions.dates import quarter_sequence
from piptide.functions.sql import aggregate, all_of, extend, literal, project
from piptide.operators import bars as price_bars
from piptide.operators import sentiment, series_state
from piptide.operators.features import filter_complete_rows, with_all_features
from piptide.operators.indicators import SMOOTHING_STATE
from piptide.plans.feature_store import SERIES_VALUES, FeatureStore
from piptide.plans.prices import screened
from piptide.plans.reporting import JobResult, finish_job, compute_metrics
from piptide.sources import schemas
from piptide.sources.payloads import accepted
from piptide.sources.tables import TableSource, create_empty_df, read_table
from piptide.sources.versioned import partition_by_quarter
from piptide.sources.workspace import materialize

_KEY = list(schemas.BAR_KEY)


def _classify_received_bars(
    store: FeatureStore, bars: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each received bar with updates applied and its `kind`: new, revised or repeated."""
    keys = bars.select(*_KEY).union(updates.select(*_KEY))
    stored = store.bars.read_near(keys).join(keys.distinct(), _KEY, "left_semi")
    merged = price_bars.apply_updates(
        stored.unionByName(bars.join(stored, _KEY, "left_anti")), updates
    )
    compared = merged.join(
        project(stored, *_KEY, old=f"struct({', '.join(schemas.PRICE_COLUMNS)})"),
        _KEY,
        "left",
    )
    is_unchanged = all_of(f"old.{name} <=> {name}" for name in schemas.PRICE_COLUMNS)
    kind_expr = f"CASE WHEN old IS NULL THEN 'new' WHEN {is_unchanged} THEN 'repeated' ELSE 'revised' END"
    return materialize(extend(compared, kind=kind_expr).drop("old"), "received-bars")


def _classify_received_scores(store: FeatureStore, logits_df: DataFrame) -> DataFrame:
    scores = sentiment.get_distinct_scores(logits_df)
    existing_ids = project(
        store.scores.read_near(scores), "article_id", repeated="true"
    )
    return materialize(
        scores.join(existing_ids, "article_id", "left").fillna(False), "received-scores"
    )


def _compute_delivery_metrics(
    received_bars: DataFrame, scores: DataFrame, latest_snapshots: DataFrame
) -> dict:
    latest_date = compute_metrics(latest_snapshots, day="max(bar_date)")["day"]
    is_late = f"news_date <= {literal(latest_date)}" if latest_date else "false"
    return compute_metrics(
        received_bars.join(
            project(latest_snapshots, "pair", newest="bar_date"), "pair", "left"
        ),
        new_bars="count_if(kind = 'new' AND (bar_date <= newest) IS NOT TRUE)",
        late_bars="count_if(kind = 'new' AND bar_date <= newest)",
        **{
            f"{kind}_bars": f"count_if(kind = '{kind}')"
            for kind in ("revised", "repeated")
        },
    ) | compute_metrics(
        scores,
        new_scores=f"count_if(NOT repeated AND NOT {is_late})",
        late_scores=f"count_if(NOT repeated AND {is_late})",
        repeated_scores="count_if(repeated)",
    )


def _find_changed_pairs(
    store: FeatureStore, received_bars: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Return each changed pair with its earliest change date (`since`) and affected date range (`first` to `last`).

    `resumed` is the date of the last snapshot before the change, if any. `earlier_ends` lists the snapshot dates
    before that.
    """
    # Small enough to broadcast: one row per calendar day.
    rescored_days = project(new_scores, bar_date="news_date").distinct()
    rescored_keys = (
        store.bars.read_near(rescored_days)
        .join(broadcast(rescored_days), "bar_date")
        .select(*_KEY)
    )
    repriced_keys = received_bars.filter("kind != 'repeated'").select(*_KEY)
    change_ranges = aggregate(
        repriced_keys.union(rescored_keys),
        "pair",
        since="min(bar_date)",
        until="max(bar_date)",
    )
    changed_pairs = project(
        change_ranges.join(
            store.newest_snapshots().select("pair", "ends"), "pair", "left"
        ),
        "pair",
        "since",
        resumed="array_max(filter(ends, day -> day < since))",
        first="coalesce(resumed, least(since, trunc(array_min(ends), 'quarter')))",
        last="greatest(until, array_max(ends))",
        earlier_ends="coalesce(array_remove(filter(ends, day -> day < since), resumed), array())",
    )
    return materialize(changed_pairs, "pairs")


def _get_affected_quarters(changed_pairs: DataFrame) -> list[int]:
    quarter_dates = project(
        changed_pairs, day=f"explode({quarter_sequence('first', 'last')})"
    )
    return sorted(
        row[0]
        for row in project(quarter_dates, partition_by_quarter("day"))
        .distinct()
        .collect()
    )


def _recompute_features(
    bars: DataFrame,
    daily_sentiment: DataFrame,
    changed_pairs: DataFrame,
    snapshots: DataFrame,
    threshold: float,
) -> DataFrame:
    """Recompute all columns for each changed pair, from its snapshot or, if it has none, from its first bar."""
    pending_bars = (
        bars.filter(price_bars.VALID_PRICES)
        .join(changed_pairs, "pair")
        .filter("(bar_date <= resumed) IS NOT TRUE")
    )
    series = series_state.resume_series(
        series_state.union_with_state(
            snapshots, sentiment.with_sentiment(pending_bars, daily_sentiment)
        )
    )
    columns = *schemas.FEATURE_TABLE.names, *SMOOTHING_STATE, "bar_index", "settled"
    return materialize(
        with_all_features(series, threshold).select(*columns), "recomputed"
    )


def _build_snapshots(recomputed: DataFrame, changed_pairs: DataFrame) -> DataFrame:
    is_quarter_end = "NOT settled AND trunc(label_date, 'quarter') IS DISTINCT FROM trunc(bar_date, 'quarter')"
    snapshots = series_state.build_state_snapshots(
        recomputed, is_quarter_end, SERIES_VALUES
    )
    with_dates = extend(
        snapshots,
        dates=f"collect_list(bar_date) OVER ({price_bars.FULL_SERIES_WINDOW})",
    ).join(changed_pairs, "pair")
    return project(
        with_dates,
        *snapshots.columns,
        ends="if(bar_date = array_max(dates), concat(earlier_ends, dates), NULL)",
    )


def _apply_delivery(
    store: FeatureStore,
    bars: TableSource,
    logits: TableSource,
    updates: DataFrame,
    threshold: float,
) -> tuple[DataFrame, dict]:
    """Apply a batch of bars, scores and updates to the store. Return the added feature rows and batch metrics."""
    received_bars = _classify_received_bars(
        store,
        price_bars.to_price_history(read_table(store.spark, bars, schemas.BARS)),
        updates,
    )
    logits_df = read_table(
        store.spark,
        logits,
        schemas.ARTICLE_LOGITS,
        ("article_id", "published_at", "logits"),
    )
    scores = _classify_received_scores(store, logits_df)
    latest_snapshots = store.newest_snapshots()
    metrics = _compute_delivery_metrics(received_bars, scores, latest_snapshots)
    new_scores = scores.filter("NOT repeated").drop("repeated")
    daily_sentiment = store.daily_sentiment(
        new_scores if metrics["new_scores"] + metrics["late_scores"] else None
    )

    changed_pairs = _find_changed_pairs(store, received_bars, new_scores)
    quarters = _get_affected_quarters(changed_pairs)
    partitions = [f"part={quarter}" for quarter in quarters]
    history = (
        store.bars.read(partitions)
        .join(received_bars, _KEY, "left_anti")
        .unionByName(received_bars.drop("kind"))
    )
    stale_snapshots = (
        store.snapshots.read(partitions)
        .union(latest_snapshots)
        .join(changed_pairs, "pair")
        .filter("bar_date >= first")
    )
    recomputed = _recompute_features(
        history,
        daily_sentiment,
        changed_pairs,
        stale_snapshots.filter("bar_date = resumed"),
        threshold,
    )

    def filter_affected_rows(features: DataFrame) -> DataFrame:
        return (
            features.join(changed_pairs, "pair")
            .filter("label_date >= since")
            .select(*schemas.FEATURE_TABLE.names)
        )

    stale_keys = filter_affected_rows(store.features.read(partitions)).select(*_KEY)
    updated_features = filter_affected_rows(filter_complete_rows(recomputed))
    # Both sides read files that later versions never modify, so the added rows don't need to be materialised.
    added = updated_features.join(stale_keys, _KEY, "left_anti")
    store.features.exchange(stale_keys, updated_features, _KEY)
    store.snapshots.exchange(
        stale_snapshots.select(*_KEY, "ends"),
        _build_snapshots(recomputed, changed_pairs),
        _KEY,
    )
    store.bars.upsert(
        received_bars.filter("kind != 'repeated' OR payload_id IS NOT NULL").drop(
            "kind"
        ),
        _KEY,
    )
    store.scores.upsert(new_scores, ["article_id"])
    return added, metrics | {
        "added_rows": added.count(),
        "quarters": [f"{n // 10}Q{n % 10}" for n in quarters],
    }


def refresh_features(
    spark: SparkSession,
    bars: TableSource,
    logits: TableSource,
    output: str,
    threshold: float = LABEL_THRESHOLD,
) -> JobResult:
    """Update `features` with new bars and article scores, creating it on the first run. Return the added rows.

    Previously ingested rows are ignored. A late-arriving bar or score corrects the stored rows that depend on it.
    """
    empty_updates = create_empty_df(spark, schemas.PRICE_HISTORY)
    added, metrics = _apply_delivery(
        FeatureStore(spark, output), bars, logits, empty_updates, threshold
    )
    return finish_job("refresh_features", output, added, **metrics)


def diff_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two versions of a feature table, returning the new values, `old_label` and the `change` type."""
    change_expr = """CASE
        WHEN old_label IS NULL THEN 'added'
        WHEN label IS NULL THEN 'removed'
        WHEN label != old_label THEN 'relabelled'
        ELSE 'same_label'
    END"""
    return extend(
        after.join(project(before, *_KEY, old_label="label"), _KEY, "full"),
        change=change_expr,
    )


def restate_features(
    spark: SparkSession,
    bars: TableSource,
    logits: TableSource,
    payloads: TableSource,
    output: str,
    threshold: float = LABEL_THRESHOLD,
) -> JobResult:
    """Like `refresh_features`, but also apply price payloads that may revise stored bars. Return a diff of all labels.

    The latest payload for a bar takes precedence regardless of arrival order. Rejected payloads go to `quarantine`.
    """
    store = FeatureStore(spark, output)
    before = store.features.read()
    with screened(spark, payloads, output) as (parsed, validation_metrics):
        updates = materialize(
            price_bars.get_latest_deliveries(
                price_bars.explode_payload_bars(accepted(parsed))
            ),
            "updates",
        )
    _, metrics = _apply_delivery(store, bars, logits, updates, threshold)
    return finish_job(
        "restate_features",
        output,
        diff_labels(before, store.features.read()),
        **metrics,
        **validation_metrics,
    )

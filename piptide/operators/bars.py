"""Daily price bars: cleaning, data quality metrics, and upserts from the price service.

Duplicate bars are removed with a map-side aggregation before any grouping by pair. After that, each pair has at most
one row per day, so every per-pair window and group is bounded by the date range rather than the table size.
"""

from pyspark.sql import DataFrame

from piptide.functions.dates import business_days_between
from piptide.functions.numbers import INFINITY, log_ratio
from piptide.functions.sql import aggregate, all_of, extend, project
from piptide.sources.schemas import BAR_KEY, PRICE_COLUMNS

BY_DATE = "PARTITION BY pair ORDER BY bar_date"
FULL_SERIES_WINDOW = (
    f"{BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)

VALID_PRICES = all_of(
    f"{price} > 0 AND {price} < {INFINITY}" for price in PRICE_COLUMNS
)
INVALID_PRICES = f"({VALID_PRICES} IS NOT TRUE)"


def deduplicate_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one row per pair and day, without validating prices. Rows with the same key must be exact duplicates."""
    return project(bars, *BAR_KEY, *PRICE_COLUMNS, *extra_columns).dropDuplicates(
        list(BAR_KEY)
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars whose OHLC prices are all finite and positive."""
    return deduplicate_bars(bars.filter(VALID_PRICES))


def invalid_bars(bars: DataFrame) -> DataFrame:
    return deduplicate_bars(bars.filter(INVALID_PRICES))


def quality(bars: DataFrame) -> DataFrame:
    """Compute data quality metrics per pair, covering duplicate, invalid, inconsistent, flat and late-arriving bars."""
    per_bar = aggregate(
        bars,
        *BAR_KEY,
        copies="count(*)",
        invalid=f"max({INVALID_PRICES})",
        inconsistent="max(high < greatest(open, low, close) OR low > least(open, high, close))",
        flat="max(high = low)",
        late="max(date(loaded_at) > bar_date)",
    )
    return aggregate(
        per_bar,
        "pair",
        stored_rows="sum(copies)",
        bars="count(*)",
        invalid_bars="count_if(invalid)",
        inconsistent_bars="count_if(inconsistent AND NOT invalid)",
        flat_bars="count_if(flat AND NOT invalid)",
        late_bars="count_if(late)",
        first_date="min(if(invalid, NULL, bar_date))",
        last_date="max(if(invalid, NULL, bar_date))",
    )


def find_calendar_gaps(series: DataFrame) -> DataFrame:
    """Find missing business days between a pair's consecutive bars, with the log return across each gap."""
    return project(
        series,
        "pair",
        previous_date=f"lag(bar_date) OVER ({BY_DATE})",
        next_date="bar_date",
        missing_days=business_days_between("previous_date", "bar_date"),
        log_return=log_ratio("close", f"lag(close) OVER ({BY_DATE})"),
    ).filter("previous_date IS NOT NULL AND missing_days > 0")


def get_latest_series(valid_payloads: DataFrame) -> DataFrame:
    """Return the bars of each pair's latest payload. Each task shuffles only its own latest payload per pair."""
    window_spec = "PARTITION BY pair ORDER BY fetched_at DESC, payload_id DESC"
    ranked_df = extend(valid_payloads, age=f"row_number() OVER ({window_spec})")
    return project(
        ranked_df.filter("age = 1"),
        "pair",
        "substring_index(pair, '/', 1) AS from_symbol",
        "substring_index(pair, '/', -1) AS to_symbol",
        "inline(bars)",
        "payload_id",
    )


def count_latest_series_bars(valid_payloads: DataFrame) -> DataFrame:
    """Count the `bars` per pair that `get_latest_series` returns, without shuffling the bars themselves."""
    return aggregate(
        valid_payloads,
        "pair",
        bars="bigint(max_by(size(bars), struct(fetched_at, payload_id)))",
    )


def explode_payload_bars(valid_payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per bar entry, each counted as one delivery."""
    return project(
        valid_payloads,
        "pair",
        "inline(bars)",
        "payload_id",
        "fetched_at",
        deliveries="1L",
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest fetched prices and the delivery count per pair and day. The output can be re-aggregated."""
    latest_expr = f"max(struct(fetched_at, payload_id, {', '.join(PRICE_COLUMNS)}))"
    per_bar = aggregate(
        deliveries, *BAR_KEY, newest=latest_expr, deliveries="sum(deliveries)"
    )
    return project(per_bar, *BAR_KEY, "newest.*", "deliveries")


def to_price_history(bars: DataFrame) -> DataFrame:
    """Convert bars to an initial price history with no payload updates applied."""
    return extend(
        deduplicate_bars(bars),
        payload_id="bigint(NULL)",
        fetched_at="NULL::TIMESTAMP_NTZ",
        change="'kept'",
    )


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert one update per pair and day into a price history. `change` records the effect of a bar's latest update.

    An update is ignored unless it is newer than the bar's current payload, so updates are idempotent and can be
    applied in any order.
    """
    cols = (*PRICE_COLUMNS, "payload_id", "fetched_at")
    joined = project(history, *BAR_KEY, old=f"struct({', '.join(cols)}, change)").join(
        project(updates, *BAR_KEY, new=f"struct({', '.join(cols)})"),
        list(BAR_KEY),
        "full",
    )
    joined = extend(
        joined,
        newer="struct(new.fetched_at, new.payload_id) > struct(old.fetched_at, old.payload_id)",
    )
    change = f"""CASE
        WHEN NOT newer THEN old.change
        WHEN old IS NULL THEN 'inserted'
        WHEN {all_of(f"old.{name} <=> new.{name}" for name in PRICE_COLUMNS)} THEN 'confirmed'
        ELSE 'updated'
    END"""
    return project(
        joined,
        *BAR_KEY,
        **{name: f"if(newer, new.{name}, old.{name})" for name in cols},
        change=change,
    )

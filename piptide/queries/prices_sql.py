"""DuckDB reference SQL for the `prices` queries. Smoothed indicators are computed recursively, row by row."""

from piptide.queries.shared_sql import parse_date_strict, number

_PRICES = ("open", "high", "low", "close")
_ENTRY_PRICES = ", ".join(
    number(
        f"(e.value ->> [k FOR k IN json_keys(e.value) IF ends_with(k, '. {name}')][-1])"
    )
    + f" AS {name}"
    for name in _PRICES
)

_PAYLOAD_CTES = f"""
documents AS MATERIALIZED (
    SELECT payload_id, upper(pair) AS pair, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM price_payloads
), series AS MATERIALIZED (
    SELECT *, document -> [k FOR k IN json_keys(document) IF contains(k, 'Time Series')][1] AS listed FROM documents
), entries AS MATERIALIZED (
    SELECT payload_id, {parse_date_strict("e.key", "%Y-%m-%d")} AS bar_date, {_ENTRY_PRICES}
    FROM series, json_each(CASE WHEN json_type(listed) = 'OBJECT' THEN listed END) e
), verdicts AS (
    SELECT payload_id, pair, fetched_at, CASE
        WHEN NOT regexp_full_match(pair, '[^/]+/[^/]+') THEN 'bad_pair'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN payload_id NOT IN (SELECT payload_id FROM entries) THEN 'no_series'
        WHEN payload_id IN (
            SELECT payload_id FROM entries WHERE bar_date IS NULL OR open + high + low + close IS NULL
        ) THEN 'bad_entry'
        ELSE 'ok' END AS status
    FROM series
), good AS (SELECT * FROM verdicts JOIN entries USING (payload_id) WHERE status = 'ok')"""

PAYLOAD_AUDIT = f"""
WITH {_PAYLOAD_CTES}
SELECT payload_id, pair, status, entries, first_date, last_date FROM verdicts LEFT JOIN (
    SELECT payload_id, count(*) AS entries, min(bar_date) AS first_date, max(bar_date) AS last_date FROM good GROUP BY 1
) USING (payload_id)"""

NEWEST_PAYLOAD_BARS = f"""
WITH {_PAYLOAD_CTES}
SELECT pair, split_part(pair, '/', 1) AS from_symbol, split_part(pair, '/', 2) AS to_symbol,
    bar_date, open, high, low, close, payload_id
FROM good QUALIFY rank() OVER (PARTITION BY pair ORDER BY fetched_at DESC, payload_id DESC) = 1"""

LATEST_DELIVERIES = f"""
WITH {_PAYLOAD_CTES}
SELECT pair, bar_date, open, high, low, close, payload_id, count(*) OVER (PARTITION BY pair, bar_date) AS deliveries
FROM good QUALIFY rank() OVER (PARTITION BY pair, bar_date ORDER BY fetched_at DESC, payload_id DESC) = 1"""

DISTINCT_BARS = "SELECT DISTINCT pair, bar_date, open, high, low, close FROM price_bars"

UPSERTED_BARS = f"""
SELECT pair, bar_date, {", ".join(f"coalesce(u.{name}, h.{name}) AS {name}" for name in _PRICES)}, payload_id,
    CASE WHEN payload_id IS NULL THEN 'kept' WHEN h.pair IS NULL THEN 'inserted'
        WHEN {" AND ".join(f"u.{name} = h.{name}" for name in _PRICES)} THEN 'confirmed' ELSE 'updated' END AS change
FROM ({DISTINCT_BARS}) h FULL JOIN ({LATEST_DELIVERIES}) u USING (pair, bar_date)"""

_VALID_PRICES = f"coalesce({' AND '.join(f'isfinite({name}) AND {name} > 0' for name in _PRICES)}, false)"
VALID_BARS = f"{DISTINCT_BARS} WHERE {_VALID_PRICES}"

BAR_QUALITY = f"""
SELECT pair, sum(copies)::BIGINT AS stored_rows, count(*) AS bars, count(*) FILTER (NOT sound) AS invalid_bars,
    count(*) FILTER (sound AND (high < open OR high < low OR high < close OR low > open OR low > close))
        AS inconsistent_bars,
    count(*) FILTER (sound AND high = low) AS flat_bars, count(*) FILTER (loaded_at::DATE > bar_date) AS late_bars,
    min(bar_date) FILTER (sound) AS first_date, max(bar_date) FILTER (sound) AS last_date
FROM (SELECT *, {_VALID_PRICES} AS sound, count(*) AS copies FROM price_bars GROUP BY ALL) GROUP BY pair"""

BY_DATE = "w AS (PARTITION BY pair ORDER BY bar_date)"

CALENDAR_GAPS = f"""
SELECT pair, previous_date, next_date,
    len([d FOR d IN range(previous_date + 1, next_date, INTERVAL 1 DAY) IF isodow(d) < 6])::INT AS missing_days,
    log_return
FROM (
    SELECT pair, lag(bar_date) OVER w AS previous_date, bar_date AS next_date,
        ln(close / lag(close) OVER w) AS log_return
    FROM ({VALID_BARS}) WINDOW {BY_DATE}
) WHERE missing_days > 0"""


def rolling(agg_func: str, column: str, window_size: int) -> str:
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {window_size} THEN list_aggregate(list({column}) {frame}, '{agg_func}') END"


def with_window_features(series_sql: str) -> str:
    """Build SQL that adds returns, Bollinger Band position, true range and labels to a price series."""
    return f"""
    SELECT *, {rolling("avg", "log_return", 7)} AS log_return_7d_mean,
        {rolling("stddev_samp", "log_return", 7)} AS log_return_7d_std,
        {rolling("avg", "close", 30)} AS close_30d_ma, {rolling("stddev_samp", "close", 30)} AS close_30d_std,
        (close - close_30d_ma) / nullif(close_30d_std, 0) AS bb_pos,
        high - low AS daily_range, close - open AS open_close_change,
        CASE WHEN n > 1 THEN greatest(high - low, abs(high - before), abs(low - before)) END AS true_range,
        CASE WHEN fwd_return > 0.002 THEN 1 WHEN fwd_return < -0.002 THEN -1 ELSE 0 END AS label
    FROM (
        SELECT *, row_number() OVER w AS n, lag(close) OVER w AS before, ln(close / before) AS log_return,
            ln(lead(close) OVER w / close) AS fwd_return
        FROM ({series_sql}) WINDOW {BY_DATE}
    ) WINDOW {BY_DATE}"""


def _ema_step(value: str, previous_ema: str, period: int, num_observations: str) -> str:
    update_expr = (
        f"2 / {period + 1} * {value} + (1 - 2 / {period + 1}) * {previous_ema}"
    )
    seed_expr = f"{previous_ema} + {value} / {period}"
    return f"CASE WHEN {num_observations} < 1 THEN 0 WHEN {num_observations} <= {period} THEN {seed_expr} ELSE {update_expr} END"


def with_indicators(series_sql: str) -> str:
    """Build SQL that extends `with_window_features` with RSI, MACD and ATR."""
    return f"""
    WITH RECURSIVE bars AS MATERIALIZED ({with_window_features(series_sql)}), steps AS (
        SELECT DISTINCT pair, 0::BIGINT AS n, 0e0 AS gains, 0e0 AS losses, 0e0 AS ranges, 0e0 AS weights,
            0e0 AS fast, 0e0 AS slow, 0e0 AS signal FROM bars
        UNION ALL
        SELECT pair, n, gains, losses, ranges, weights, fast, slow, {_ema_step("(fast - slow)", "signal", 9, "n - 25")}
        FROM (
            SELECT b.pair, b.n, gains * 13 / 14 + greatest(close - before, 0) AS gains,
                losses * 13 / 14 + greatest(before - close, 0) AS losses,
                ranges * 13 / 14 + coalesce(true_range, 0) AS ranges, weights * 13 / 14 + (b.n > 1)::INT AS weights,
                {_ema_step("close", "fast", 12, "b.n")} AS fast, {_ema_step("close", "slow", 26, "b.n")} AS slow, signal
            FROM steps s JOIN bars b ON b.pair = s.pair AND b.n = s.n + 1
        )
    )
    SELECT bars.*, CASE WHEN n > 14 THEN 100 * gains / nullif(gains + losses, 0) END AS rsi,
        CASE WHEN n > 14 THEN ranges / weights END AS atr, CASE WHEN n >= 26 THEN fast - slow END AS macd,
        CASE WHEN n >= 34 THEN signal END AS macd_signal, macd - macd_signal AS macd_hist
    FROM bars JOIN steps USING (pair, n)"""


RETURN_FEATURES = f"""
SELECT pair, bar_date, log_return, log_return_7d_mean, log_return_7d_std, daily_range, open_close_change
FROM ({with_window_features(VALID_BARS)})"""
BAND_POSITION = f"SELECT pair, bar_date, close_30d_ma, close_30d_std, bb_pos FROM ({with_window_features(VALID_BARS)})"
DIRECTION_LABELS = f"SELECT pair, bar_date, fwd_return, label FROM ({with_window_features(VALID_BARS)})"
RELATIVE_STRENGTH = f"SELECT pair, bar_date, rsi FROM ({with_indicators(VALID_BARS)})"
CONVERGENCE_DIVERGENCE = f"SELECT pair, bar_date, macd, macd_signal, macd_hist FROM ({with_indicators(VALID_BARS)})"
AVERAGE_TRUE_RANGE = (
    f"SELECT pair, bar_date, true_range, atr FROM ({with_indicators(VALID_BARS)})"
)

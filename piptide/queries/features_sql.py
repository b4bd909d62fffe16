"""DuckDB SQL equivalents of the `features` queries. Scalers are fitted on fully expanded windows."""

from piptide.queries.articles_sql import article_content, cleaned
from piptide.queries.news_sql import RELEVANT_RECORDS, top_five_by_tone
from piptide.queries.prices_sql import (
    BY_DATE,
    UPSERTED_BARS,
    rolling,
    with_window_features,
    with_indicators,
)
from piptide.queries.sentiment_sql import MERGED_SERIES, merge_with_text_scores
from piptide.queries.shared_sql import correlation
from piptide.sources.schemas import FEATURE_TABLE as STORED_COLUMNS
from piptide.sources.schemas import MODEL_FEATURES

_NAMES = list(MODEL_FEATURES)
_VECTOR = f"[{', '.join(MODEL_FEATURES)}]"


def _with_sentiment_features(series: str) -> str:
    return f"""
    SELECT *, {rolling("avg", "sentiment", 7)} AS sentiment_7d_mean,
        {rolling("stddev_samp", "sentiment", 7)} AS sentiment_7d_std,
        sentiment - sentiment_7d_mean AS sentiment_delta,
        ln(close / lag(close) OVER w) * sentiment AS return_x_sentiment,
        coalesce(sign(close - lag(close, 30) OVER w) = sign({rolling("avg", "sentiment", 30)}), false)::INT
            AS confluence
    FROM ({series}) WINDOW {BY_DATE}"""


def feature_table(series: str) -> str:
    columns = ", ".join(name for name in STORED_COLUMNS.names if name != "label_date")
    features_sql = with_indicators(_with_sentiment_features(series))
    return f"SELECT * FROM (SELECT {columns} FROM ({features_sql})) WHERE COLUMNS(*) IS NOT NULL"


SENTIMENT_FEATURES = f"SELECT * EXCLUDE (open, high, low, close) FROM ({_with_sentiment_features(MERGED_SERIES)})"
FEATURE_TABLE = feature_table(MERGED_SERIES)

VALID_UPSERTED_BARS = f"""
SELECT * EXCLUDE (payload_id, change) FROM ({UPSERTED_BARS})
WHERE isfinite(open + high + low + close) AND least(open, high, low, close) > 0"""


def rebuilt_feature_table(bars: str, candidates: str) -> str:
    articles_sql = f"(SELECT *, url AS article_id FROM ({article_content(f'({top_five_by_tone(candidates)})')}))"
    return feature_table(merge_with_text_scores(bars, cleaned(articles_sql)))


REBUILT_FEATURE_TABLE = rebuilt_feature_table(VALID_UPSERTED_BARS, RELEVANT_RECORDS)

LABEL_DISTRIBUTION = f"""
SELECT pair, threshold_bp, wanted AS label,
    count(*) FILTER (wanted = coalesce(sign(fwd_return) * (abs(fwd_return) > threshold_bp / 10000)::INT, 0))
        AS label_rows,
    100 * label_rows / count(*) AS pct
FROM (SELECT *, unnest([-1, 0, 1]) AS wanted
    FROM (SELECT *, unnest([10, 20, 40]) AS threshold_bp FROM ({with_window_features(MERGED_SERIES)})))
GROUP BY pair, threshold_bp, wanted"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT pair, bar_date, unnest(range(20)) AS n, unnest({[*_NAMES, "fwd_return"]}) AS name,
        unnest(list_append({_VECTOR}, fwd_return)) AS value
    FROM ({FEATURE_TABLE})
)
SELECT pair, a.name AS feature_a, b.name AS feature_b, count(*) AS observations,
    {correlation("a.value", "b.value")} AS correlation
FROM cells a JOIN cells b USING (pair, bar_date) WHERE a.n < b.n GROUP BY pair, a.name, b.name"""

SENTIMENT_LEAD_LAG = f"""
WITH series AS MATERIALIZED ({with_window_features(MERGED_SERIES)})
SELECT s.pair, lead_rows, count(r.log_return) AS observations,
    {correlation("s.sentiment", "r.log_return")} AS correlation
FROM (SELECT *, unnest(range(-5, 6))::INT AS lead_rows FROM series) s
LEFT JOIN series r ON r.pair = s.pair AND r.n = s.n + lead_rows GROUP BY s.pair, lead_rows"""

_SAMPLES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY pair) AS m FROM (
    SELECT pair, bar_date AS target_date, row_number() OVER w - 31 AS sample_index, label + 1 AS y,
        list({_VECTOR}) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS steps
    FROM ({FEATURE_TABLE}) WINDOW {BY_DATE}
) WHERE sample_index >= 0"""
_TWO_WAY_SPLIT = f"SELECT *, if(sample_index < floor(0.8e0 * m), 'train', 'test') AS split FROM ({_SAMPLES_SQL}) WHERE m >= 2"
_THREE_WAY_SPLIT = f"""
SELECT *, floor(0.85e0 * m) AS c, CASE
    WHEN sample_index < c - ceil((0.15e0 / 0.85e0) * c) THEN 'train' WHEN sample_index < c THEN 'val' ELSE 'test'
END AS split FROM ({_SAMPLES_SQL}) WHERE m >= 3"""

LOOKBACK_SAMPLES = f"SELECT pair, target_date, sample_index, flatten(steps) AS features, y FROM ({_SAMPLES_SQL})"
TRAIN_TEST_SPLIT = (
    f"SELECT pair, target_date, sample_index, y, split FROM ({_TWO_WAY_SPLIT})"
)
TRAIN_VAL_TEST_SPLIT = (
    f"SELECT pair, target_date, sample_index, y, split FROM ({_THREE_WAY_SPLIT})"
)


def _scaler_sql(samples: str, num_features: int) -> str:
    return f"""
    SELECT pair, (n % {num_features})::INT AS feature_index, count(*) AS observations, avg(value) AS mean,
        if(stddev_pop(value) < 1e-12, 1, stddev_pop(value)) AS scale
    FROM (SELECT pair, unnest(flatten(steps)) AS value, unnest(range(570)) AS n FROM {samples}) GROUP BY ALL"""


_TRAIN_WINDOW_SCALER = _scaler_sql(f"({_TWO_WAY_SPLIT}) WHERE split = 'train'", 570)
_TRAIN_STEP_SCALER = _scaler_sql(f"({_THREE_WAY_SPLIT}) WHERE split = 'train'", 19)
_TRAIN_VAL_STEP_SCALER = _scaler_sql(f"({_THREE_WAY_SPLIT}) WHERE split != 'test'", 19)

FLAT_SCALER = (
    f"SELECT * RENAME (observations AS train_samples) FROM ({_TRAIN_WINDOW_SCALER})"
)
SEQUENCE_SCALER = f"""
SELECT pair, {_NAMES}[feature_index + 1] AS feature, observations AS stacked_rows, mean, scale FROM ({_TRAIN_STEP_SCALER})"""

SCALER_REFIT_SKEW = f"""
SELECT pair, {_NAMES}[feature_index + 1] AS feature, t.mean AS train_mean, t.scale AS train_scale, r.mean AS refit_mean,
    r.scale AS refit_scale, (r.mean - t.mean) / t.scale AS mean_shift, r.scale / t.scale AS scale_ratio
FROM ({_TRAIN_STEP_SCALER}) t JOIN ({_TRAIN_VAL_STEP_SCALER}) r USING (pair, feature_index)"""

SCALED_SEQUENCES = f"""
SELECT pair, target_date, split, y,
    [[(step[i] - means[i]) / scales[i] FOR i IN range(1, 20)] FOR step IN steps] AS inputs
FROM ({_THREE_WAY_SPLIT}) JOIN (
    SELECT pair, list(mean ORDER BY feature_index) AS means, list(scale ORDER BY feature_index) AS scales
    FROM ({_TRAIN_STEP_SCALER}) GROUP BY pair
) USING (pair)"""

TIME_SERIES_FOLDS = f"""
SELECT fold, pair, target_date, sample_index, y, if(sample_index < m - (6 - fold) * (m // 6), 'train', 'test') AS role
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM ({_SAMPLES_SQL}))
WHERE m >= 6 AND sample_index < m - (5 - fold) * (m // 6)"""

TRAINING_READINESS = f"""
SELECT pair, count(label) AS feature_rows, count(*) FILTER (n > 0) AS samples,
    count(*) FILTER (trains) AS train_samples,
    (count(DISTINCT label) FILTER (n > 0))::INT AS classes,
    (count(DISTINCT label) FILTER (trains))::INT AS train_classes,
    CASE WHEN samples = 0 THEN 'no_samples' WHEN train_samples = 0 THEN 'empty_split'
        WHEN train_classes < 3 THEN 'missing_class' ELSE 'ok' END AS status
FROM (SELECT DISTINCT pair FROM price_bars) LEFT JOIN (
    SELECT pair, label, row_number() OVER w - 30 AS n,
        n BETWEEN 1 AND floor(0.8e0 * (count(*) OVER (PARTITION BY pair) - 30)) AS trains
    FROM ({FEATURE_TABLE}) WINDOW {BY_DATE}
) USING (pair) GROUP BY pair"""

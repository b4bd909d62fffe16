"""DuckDB reference SQL for the `runs` queries."""

from piptide.queries.prices_sql import DIRECTION_LABELS

_CLASSES = "['SELL', 'HOLD', 'BUY']"

PREDICTION_OUTCOMES = f"""
SELECT run_id, p.pair, target_date, fwd_return, {_CLASSES}[label + 2] AS actual,
    {_CLASSES}[list_position(chances, list_max(chances))] AS predicted, chances[label + 2] AS p_actual
FROM (SELECT DISTINCT run_id, pair, target_date, [p_sell, p_hold, p_buy] AS chances FROM run_predictions) p
JOIN ({DIRECTION_LABELS}) b ON b.pair = p.pair AND bar_date = target_date
WHERE fwd_return IS NOT NULL AND len([c FOR c IN chances IF c BETWEEN 0 AND 1]) = 3"""

CONFUSION_MATRIX = f"""
SELECT run_id, a AS actual, p AS predicted, count(*) FILTER (o.actual = a AND o.predicted = p) AS outcomes
FROM (SELECT *, unnest({_CLASSES}) AS p FROM (SELECT *, unnest({_CLASSES}) AS a FROM ({PREDICTION_OUTCOMES}))) o
GROUP BY run_id, a, p"""

CLASS_REPORT = f"""
SELECT run_id, class_name, p AS precision, r AS recall, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, support FROM (
    SELECT run_id, class_name, count(*) FILTER (actual = class_name) AS support,
        coalesce(avg((actual = predicted)::INT) FILTER (predicted = class_name), 0) AS p,
        coalesce(avg((actual = predicted)::INT) FILTER (actual = class_name), 0) AS r
    FROM (SELECT *, unnest({_CLASSES}) AS class_name FROM ({PREDICTION_OUTCOMES})) GROUP BY ALL
)"""

SUMMARY_METRICS = f"""
WITH classes AS (
    SELECT run_id, support, unnest(['Precision', 'Recall', 'F1-score']) AS name,
        unnest([precision, recall, f1]) AS value
    FROM ({CLASS_REPORT})
)
SELECT run_id, 'Accuracy' AS metric, avg((actual = predicted)::INT) AS score FROM ({PREDICTION_OUTCOMES})
GROUP BY run_id
UNION ALL SELECT run_id, 'Macro_avg_' || name, avg(value) FROM classes GROUP BY run_id, name
UNION ALL SELECT run_id, 'Weighted_avg_' || name, sum(value * support) / sum(support) FROM classes
GROUP BY run_id, name"""

CROSS_ENTROPY = f"""
SELECT run_id, sum(n)::BIGINT AS outcomes, sum(mean * n) / sum(n) AS mean_loss, avg(mean) AS batch_loss FROM (
    SELECT run_id, count(*) AS n, avg(-ln(greatest(p_actual, 1e-15))) AS mean FROM (
        SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY target_date, pair) - 1) // 32 AS batch
        FROM ({PREDICTION_OUTCOMES})
    ) GROUP BY run_id, batch
) GROUP BY run_id"""

CUMULATIVE_PROFIT = f"""
SELECT *, sum(profit) OVER w AS cumulative_profit, sum(fwd_return) OVER w AS buy_and_hold FROM (
    SELECT run_id, pair, target_date, list_position({_CLASSES}, predicted) - 2 AS position, fwd_return,
        "position" * fwd_return AS profit
    FROM ({PREDICTION_OUTCOMES})
) WINDOW w AS (PARTITION BY run_id, pair ORDER BY target_date)"""

BACKTEST_SUMMARY = f"""
SELECT run_id, pair, count(*) AS outcomes, count(*) FILTER ("position" != 0) AS trades,
    count(*) FILTER (profit > 0) AS wins,
    sum(profit) AS total_profit, sum(fwd_return) AS buy_and_hold,
    max(greatest(peak, 0) - cumulative_profit) AS max_drawdown
FROM (
    SELECT *, max(cumulative_profit) OVER (PARTITION BY run_id, pair ORDER BY target_date) AS peak
    FROM ({CUMULATIVE_PROFIT})
) GROUP BY run_id, pair"""

BACKTEST_SIGNIFICANCE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (w ORDER BY target_date) AS i, count(*) OVER w AS n
    FROM ({CUMULATIVE_PROFIT}) WINDOW w AS (PARTITION BY run_id, pair)
), rotations AS (
    SELECT run_id, pair, (b.i - a.i + a.n) % a.n AS k, sum(a.position * b.fwd_return) AS profit, sum(a.profit) AS actual
    FROM numbered a JOIN numbered b USING (run_id, pair) GROUP BY ALL
), tests AS (
    SELECT run_id, pair, count(*) AS outcomes, max(profit) FILTER (k = 0) AS total_profit, avg(profit) AS chance_profit,
        count(*) FILTER (profit >= actual - 1e-12) / count(*) AS p_value
    FROM rotations GROUP BY ALL
)
SELECT * EXCLUDE (adjusted), min(adjusted) OVER (ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value / cume_dist() OVER (ORDER BY p_value) AS adjusted FROM tests)"""

RUN_LEADERBOARD = f"""
SELECT pair, run_id, model_type, params.window_size, params.learning_rate, outcomes, accuracy, majority_share,
    (row_number() OVER (PARTITION BY pair ORDER BY accuracy DESC, outcomes DESC, run_id))::INT AS place
FROM (
    SELECT pair, run_id, count(*) AS outcomes, count(*) FILTER (actual = predicted) / count(*) AS accuracy,
        list_max(map_values(histogram(actual))) / count(*) AS majority_share
    FROM ({PREDICTION_OUTCOMES}) GROUP BY pair, run_id
) LEFT JOIN model_runs USING (run_id)"""

HISTORY_ROWS = """
WITH documents AS MATERIALIZED (
    SELECT run_id, model_type, CASE WHEN json_valid(history) THEN history::JSON END AS doc FROM model_runs
), curves AS (
    SELECT run_id, split, 'loss' AS metric, doc -> (split || '_loss') AS entries, CASE
        WHEN json_type(doc -> 'epochs_trained') = 'UBIGINT' THEN (doc ->> 'epochs_trained')::BIGINT
        ELSE json_array_length(doc -> 'train_loss') END AS kept
    FROM (SELECT *, unnest(['train', 'val']) AS split FROM documents WHERE model_type = 'sequence')
    UNION ALL
    SELECT run_id, json_keys(doc)[1] AS split, json_keys(doc -> split)[1] AS metric,
        (doc -> split) -> metric AS entries,
        json_array_length(entries)
    FROM documents WHERE model_type = 'tree'
)
SELECT run_id, split, metric, e.key::INT + 1 AS step,
    CASE WHEN e.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN e.value::DOUBLE END AS value
FROM curves, json_each(CASE WHEN json_type(entries) = 'ARRAY' THEN entries END) e WHERE step <= kept"""

BEST_TRAINING_STEP = f"""
SELECT run_id, model_type, count(*)::INT AS points, first(step ORDER BY value, step) AS best_step,
    min(value) AS best_loss,
    last(value ORDER BY step) AS last_loss, min(step) FILTER (stalled) AS stop_step
FROM (
    SELECT *, min(value) OVER (w ROWS 14 PRECEDING)
        >= min(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 15 PRECEDING) AS stalled
    FROM ({HISTORY_ROWS}) JOIN model_runs USING (run_id)
    WHERE value IS NOT NULL AND (model_type = 'tree' OR split = 'val') WINDOW w AS (PARTITION BY run_id ORDER BY step)
) GROUP BY run_id, model_type"""

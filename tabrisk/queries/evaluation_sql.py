"""The model evaluation and hyperparameter search queries in DuckDB SQL."""

from tabrisk.queries.common_sql import comma_join, safe_divide_sql

_METRICS = ("accuracy", "precision", "recall", "f1", "auc")

_HAS_VALID_PREDICTION = "label IN (0, 1) AND prediction IN (0, 1)"
_HAS_VALID_PROBABILITY = "label IN (0, 1) AND isfinite(probability)"

MATRIX_AND_RATES = f"""
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    (tp + tn) / count(*) AS accuracy, {safe_divide_sql("tp", "tp + fp")} AS precision,
    {safe_divide_sql("tp", "tp + fn")} AS recall, {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1
"""


def _metrics_sql(group_cols: str, condition: str, table: str = "model_scores") -> str:
    """Build a subquery of all metrics per group; AUC uses the positive class's mid-rank sum."""
    return f"""(
        SELECT {group_cols}, {MATRIX_AND_RATES}, count(*) FILTER (label = 1) AS positives,
               count(*) FILTER (label = 0) AS negatives,
               (sum(mid_rank * label) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank
              FROM {table} WHERE {condition})
        GROUP BY {group_cols}
    )"""


_FOLD_METRICS = _metrics_sql(
    "model, side, fold",
    f"side IN ('train', 'test') AND {_HAS_VALID_PREDICTION} AND {_HAS_VALID_PROBABILITY}",
)
_DEFAULT_THRESHOLD_PREDICTIONS = (
    "(SELECT * REPLACE ((probability > 0.5)::INT AS prediction) FROM model_scores)"
)

CONFUSION_METRICS = f"""
    SELECT model, side, fold, {MATRIX_AND_RATES}
    FROM model_scores WHERE {_HAS_VALID_PREDICTION} GROUP BY model, side, fold
"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT model, entry, {MATRIX_AND_RATES}, tp + fn AS support
        FROM (SELECT model, unnest(['no_attrition', 'attrition']) AS entry,
                     unnest([1 - label, label]) AS label,
                     unnest([1 - prediction, prediction]) AS prediction
              FROM model_scores WHERE side = 'holdout' AND {_HAS_VALID_PREDICTION})
        GROUP BY model, entry
    )
    SELECT model, entry, precision, recall, f1, support, accuracy FROM classes
    UNION ALL
    SELECT model, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
           max(accuracy)
    FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted_avg', weighted_avg(precision, support), weighted_avg(recall, support),
           weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY model
"""

ROC_AUC = f"""
    SELECT model, side, fold, positives, negatives, auc
    FROM {_metrics_sql("model, side, fold", _HAS_VALID_PROBABILITY)}
"""

COMPARE_MODELS = f"""
    SELECT model, positives + negatives AS scored_rows, f1, precision, recall, auc,
           row_number() OVER (ORDER BY f1 DESC, model) = 1 AS best
    FROM {_metrics_sql("model", f"side = 'holdout' AND {_HAS_VALID_PROBABILITY}", _DEFAULT_THRESHOLD_PREDICTIONS)}
"""

HOLDOUT_LEADERBOARD = f"""
    SELECT model, row_number() OVER (ORDER BY f1 DESC, model)::INT AS place, tn, fp, fn, tp,
           f1, precision, recall, auc
    FROM {_metrics_sql("model", f"side = 'holdout' AND {_HAS_VALID_PREDICTION} AND {_HAS_VALID_PROBABILITY}")}
"""

CV_SUMMARY = f"""
    SELECT model, metric, avg(score) FILTER (side = 'test') AS test_mean,
           stddev_pop(score) FILTER (side = 'test') AS test_std,
           avg(score) FILTER (side = 'train') AS train_mean,
           stddev_pop(score) FILTER (side = 'train') AS train_std, train_mean - test_mean AS gap,
           CASE WHEN gap > 0.10 THEN 'overfit' WHEN gap > 0.05 THEN 'mild'
                WHEN gap IS NOT NULL THEN 'ok' END AS verdict
    FROM (SELECT model, side, unnest({list(_METRICS)}) AS metric,
                 unnest([{comma_join(_METRICS)}]) AS score
          FROM {_FOLD_METRICS})
    GROUP BY model, metric
"""

_MEANS_AND_STDDEVS = comma_join(
    f"{agg_func}({metric}) FILTER (side = 'test') AS {metric}_{suffix}"
    for metric in _METRICS
    for agg_func, suffix in (("avg", "mean"), ("stddev_pop", "std"))
)

CV_LEADERBOARD = f"""
    SELECT model, row_number() OVER (ORDER BY f1_mean DESC, model)::INT AS place, * EXCLUDE (model)
    FROM (SELECT model, {_MEANS_AND_STDDEVS},
                 coalesce(avg(f1) FILTER (side = 'train') - f1_mean > 0.10, false) AS overfitting
          FROM {_FOLD_METRICS} GROUP BY model)
    WHERE f1_mean IS NOT NULL
"""

FOLD_SCORE_DISTRIBUTION = f"""
    SELECT *, f1 < q1 - 1.5 * (q3 - q1) - 1e-9 OR f1 > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
    FROM (SELECT model, fold, f1, min(f1) OVER folds AS minimum,
                 quantile_cont(f1, 0.25) OVER folds AS q1,
                 quantile_cont(f1, 0.5) OVER folds AS median,
                 quantile_cont(f1, 0.75) OVER folds AS q3, max(f1) OVER folds AS maximum
          FROM ({CONFUSION_METRICS}) WHERE side = 'test' WINDOW folds AS (PARTITION BY model))
"""

_HAS_FIVE_FINITE_SCORES = (
    "len({0}) = 5 AND len([score FOR score IN {0} IF isfinite(score)]) = 5"
)
_RANKED_CANDIDATES = f"""(
    SELECT *, list_avg(test_scores) AS mean_test_f1,
           row_number() OVER (
               PARTITION BY search_id ORDER BY round(list_avg(test_scores), 9) DESC, candidate_id
           )::INT AS place
    FROM search_results WHERE {_HAS_FIVE_FINITE_SCORES.format("test_scores")}
)"""

TOP_CANDIDATES = f"""
    SELECT search_id, place, candidate_id, model, mean_test_f1,
           list_stddev_pop(test_scores) AS std_test_f1,
           CASE WHEN {_HAS_FIVE_FINITE_SCORES.format("train_scores")}
                THEN list_avg(train_scores) END AS mean_train_f1
    FROM {_RANKED_CANDIDATES} WHERE place <= 20
"""

BEST_HYPERPARAMETERS = f"""
    SELECT search_id, candidate_id, model, replace(chosen.param, 'classifier__', '') AS parameter,
           chosen.setting AS setting, mean_test_f1 AS best_f1
    FROM (SELECT *, unnest(params) AS chosen FROM {_RANKED_CANDIDATES} WHERE place = 1)
    WHERE chosen IS NOT NULL
"""

TUNE_DECISION_THRESHOLD = f"""
    WITH judged AS (SELECT * FROM model_scores WHERE label IN (0, 1) AND isfinite(probability)),
    chosen AS (
        SELECT * FROM (
            SELECT model, probability AS threshold, sum(label) OVER (PARTITION BY model) AS leavers,
                   2 * sum(label) OVER above / (count(*) OVER above + leavers) AS tuning_f1
            FROM judged WHERE side = 'test'
            WINDOW above AS (PARTITION BY model ORDER BY probability DESC)
        ) WHERE leavers > 0
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY tuning_f1 DESC, threshold DESC) = 1
    )
    SELECT chosen.model, threshold, tuning_f1,
           count(*) FILTER (label = 0 AND probability < threshold) AS tn,
           count(*) FILTER (label = 0 AND probability >= threshold) AS fp,
           count(*) FILTER (label = 1 AND probability < threshold) AS fn,
           count(*) FILTER (label = 1 AND probability >= threshold) AS tp,
           {safe_divide_sql("tp", "tp + fp")} AS precision, {safe_divide_sql("tp", "tp + fn")} AS recall,
           {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
           {safe_divide_sql("2 * count(*) FILTER (label = 1 AND probability > 0.5)",
                  "tp + fn + count(*) FILTER (probability > 0.5)")} AS default_f1
    FROM chosen LEFT JOIN (SELECT * FROM judged WHERE side = 'holdout') AS held_out
        ON chosen.model IS NOT DISTINCT FROM held_out.model
    GROUP BY chosen.model, threshold, tuning_f1
"""

"""DuckDB reference queries for the validation jobs."""

_SCORED = "(FROM pd_scores WHERE fit IS NOT NULL AND outcome IS NOT NULL)"

CONFUSION_MATRICES = f"""
    SELECT *, tn / nullif(tn + fp, 0) AS tnr, fp / nullif(tn + fp, 0) AS fpr,
           tp / nullif(tp + fn, 0) AS tpr, fn / nullif(tp + fn, 0) AS fnr,
           fp / nullif(tp + fp, 0) AS fdr, tp / nullif(tp + fp, 0) AS tdr
    FROM (SELECT model_name, threshold,
                 count(*) FILTER (fit < threshold AND outcome = 0) AS tn,
                 count(*) FILTER (fit >= threshold AND outcome = 0) AS fp,
                 count(*) FILTER (fit < threshold AND outcome = 1) AS fn,
                 count(*) FILTER (fit >= threshold AND outcome = 1) AS tp
          FROM (SELECT *, unnest([0e0, 0.05e0, 0.2e0, 0.4e0, 0.6e0, 0.8e0, 1e0]) AS threshold
                FROM {_SCORED})
          GROUP BY ALL)
"""

CLASS_SCORES = f"""
    WITH classes AS (
        SELECT model_name, class, count(*) FILTER (outcome = class) AS support,
               coalesce(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS p,
               coalesce(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS r,
               avg((predicted = outcome)::INT) AS accuracy
        FROM (SELECT *, (fit >= 0.05e0)::INT AS predicted, unnest([0, 1]) AS class FROM {_SCORED})
        GROUP BY ALL),
    scored AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes)
    SELECT model_name, class::VARCHAR AS label, support, p AS precision_score, r AS recall_score,
           f AS f1_score, accuracy
    FROM scored
    UNION ALL
    SELECT model_name, 'macro', sum(support)::BIGINT, avg(p), avg(r), avg(f), max(accuracy)
    FROM scored GROUP BY model_name
    UNION ALL
    SELECT model_name, 'weighted', sum(support)::BIGINT, sum(p * support) / sum(support),
           sum(r * support) / sum(support), sum(f * support) / sum(support), max(accuracy)
    FROM scored GROUP BY model_name
"""

ROC_POINTS = f"""
    WITH steps AS (
        SELECT model_name, fit AS threshold, sum(outcome) AS hits, sum(1 - outcome) AS misses
        FROM {_SCORED} GROUP BY ALL
        UNION ALL
        SELECT DISTINCT model_name, NULL, 0, 0 FROM {_SCORED})
    SELECT model_name, row_number() OVER down - 1 AS point_no, threshold,
           (sum(hits) OVER down)::BIGINT AS tp, (sum(misses) OVER down)::BIGINT AS fp,
           sum(hits) OVER down / nullif(sum(hits) OVER whole, 0) AS tpr,
           sum(misses) OVER down / nullif(sum(misses) OVER whole, 0) AS fpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name),
           down AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
"""

AUC_BY_PORTFOLIO = f"""
    SELECT model_name, portfolio, count(*) AS n, sum(outcome)::BIGINT AS defaults,
           avg(outcome) AS default_rate,
           (avg(midrank) FILTER (outcome = 1) - (sum(outcome) + 1) / 2)
               / nullif(sum(1 - outcome), 0) AS auc,
           avg(pow(fit - outcome, 2)) AS brier_score
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS midrank
          FROM {_SCORED} WHERE portfolio IS NOT NULL
          WINDOW up AS (PARTITION BY model_name, portfolio ORDER BY fit))
    GROUP BY ALL
"""

DEFAULT_COUNT_PROBABILITIES = """
    WITH counts AS (
        SELECT *, unnest(range(n)) AS k
        FROM (SELECT obs_time, fit AS p, count(*) AS n FROM pd_scores
              WHERE model_name = 'rating_grades' AND obs_time IS NOT NULL AND fit BETWEEN 0 AND 1
              GROUP BY ALL)),
    summed AS (
        SELECT *, sum(CASE WHEN p = 0 THEN (k = 0)::INT WHEN p = 1 THEN 0
                           ELSE exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
                                    + k * ln(p) + (n - k) * ln(1 - p)) END)
                      OVER (PARTITION BY obs_time, p ORDER BY k) AS at_most
        FROM counts)
    SELECT obs_time, p AS grade_pd, k AS default_count, n, if(at_most < 1e-9, 0, at_most) AS cdf,
           if(1 - at_most < 1e-9, 0, 1 - at_most) AS upper_tail
    FROM summed
"""

CALIBRATION_BINS = f"""
    WITH ordered AS (
        SELECT model_name, list(fit ORDER BY fit) AS xs, count(*) - 1 AS span
        FROM {_SCORED} GROUP BY model_name),
    cuts AS (
        SELECT model_name, list_distinct(list_transform(range(11), lambda i:
                   xs[i * span // 10 + 1] + (i * span % 10 / 10)
                   * (xs[(i * span + 9) // 10 + 1] - xs[i * span // 10 + 1]))) AS edges
        FROM ordered)
    SELECT model_name, strategy, bin::INT AS bin, count(*) AS n, avg(fit) AS mean_fit,
           avg(outcome) AS mean_outcome
    FROM (SELECT model_name, fit, outcome, 'quantile' AS strategy,
                 greatest(len(list_filter(edges, lambda edge: edge < fit)) - 1, 0) AS bin
          FROM {_SCORED} JOIN cuts USING (model_name) WHERE len(edges) > 1
          UNION ALL
          SELECT model_name, fit, outcome, 'uniform',
                 len(list_filter(range(1, 20), lambda i: i / 20 <= fit))
          FROM {_SCORED})
    GROUP BY ALL
"""

FIT_AND_OUTCOME_BY_PERIOD = """
    SELECT risk_type, model_name, obs_time, count(*) AS n, avg(fit) AS mean_fit,
           avg(outcome) AS mean_outcome
    FROM (SELECT 'pd' AS risk_type, model_name, obs_time, fit, outcome FROM pd_scores
          UNION ALL
          SELECT 'lgd', model_name, obs_time, fit, outcome FROM lgd_scores)
    WHERE obs_time + fit + outcome IS NOT NULL
    GROUP BY ALL
"""

FIT_DENSITIES = """
    WITH ranges AS (
        SELECT model_name, count(*) AS total, min(fit) - (min(fit) = max(fit))::INT / 2 AS lo,
               max(fit) + (min(fit) = max(fit))::INT / 2 AS hi
        FROM pd_scores WHERE fit IS NOT NULL GROUP BY model_name),
    counts AS (
        SELECT model_name, least(19, floor((20 * (fit - lo)) / (hi - lo)))::INT AS bin,
               count(*) AS found
        FROM pd_scores JOIN ranges USING (model_name) WHERE fit IS NOT NULL GROUP BY ALL)
    SELECT model_name, bin, lo + bin * width AS bin_low, lo + (bin + 1) * width AS bin_high,
           coalesce(found, 0) AS n, coalesce(found, 0) / width / total AS density
    FROM (SELECT *, (hi - lo) / 20 AS width, unnest(range(20))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (model_name, bin)
"""

INFORMATION_MEASURES = f"""
    SELECT model_name, count(*) AS n, avg(-log2(q)) AS information_bits,
           avg(-ln(q)) AS cross_entropy,
           avg(if(fit IN (0, 1), 0, -fit * ln(fit) - (1 - fit) * ln(1 - fit))) AS entropy,
           if(avg(outcome) IN (0, 1), 0,
              -avg(outcome) * ln(avg(outcome)) - (1 - avg(outcome)) * ln(1 - avg(outcome)))
               AS base_entropy
    FROM (SELECT *, greatest(if(outcome = 1, fit, 1 - fit), 1e-15) AS q
          FROM {_SCORED} WHERE fit BETWEEN 0 AND 1)
    GROUP BY model_name
"""

RECALIBRATED_SCORES = """
    SELECT id, obs_time, model_name, fit,
           if(rate > 0 AND rate < 1 AND fit BETWEEN 0 AND 1,
              fit * 0.05 * (1 - rate) / (fit * 0.05 * (1 - rate) + (1 - fit) * 0.95 * rate),
              NULL) AS fit_target
    FROM (SELECT *, avg(outcome) OVER (PARTITION BY model_name) AS rate
          FROM pd_scores WHERE fit IS NOT NULL)
"""

"""DuckDB reference queries for the weight-of-evidence jobs."""

_WOE_CTE = """
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS place, * FROM loan_panel WHERE default_time IS NOT NULL),
    cells AS MATERIALIZED (
        UNPIVOT (SELECT place, default_time, ltv_time, interest_rate_time, hpi_time, gdp_time,
                        uer_time, ltv_orig_time, fico_orig_time::DOUBLE AS fico_orig_time,
                        retype_co_orig_time::DOUBLE AS retype_co_orig_time,
                        retype_pu_orig_time::DOUBLE AS retype_pu_orig_time
                 FROM numbered)
        ON COLUMNS(* EXCLUDE (place, default_time)) INTO NAME feature VALUE x),
    ordered AS (
        SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS span,
               if(feature IN ('ltv_time', 'interest_rate_time', 'fico_orig_time'), 10, 5) AS k
        FROM cells WHERE feature NOT LIKE 'retype%' GROUP BY feature),
    cuts AS (
        SELECT feature, list_distinct(list_transform(range(k + 1), lambda i:
                   xs[i * span // k + 1] + (i * span % k / k)
                   * (xs[(i * span + k - 1) // k + 1] - xs[i * span // k + 1]))) AS edges
        FROM ordered),
    binned AS MATERIALIZED (
        SELECT place, default_time, feature,
               if(edges IS NULL, x, greatest(len(list_filter(edges, lambda e: e < x)) - 1, 0))::INT
                   AS bin
        FROM cells LEFT JOIN cuts USING (feature)
        WHERE edges IS NULL OR len(edges) > 1),
    shares AS (
        SELECT *, defaults / nullif(sum(defaults) OVER (PARTITION BY feature), 0) AS d,
               non_defaults / nullif(sum(non_defaults) OVER (PARTITION BY feature), 0) AS g
        FROM (SELECT feature, bin, sum(default_time)::BIGINT AS defaults,
                     sum(1 - default_time)::BIGINT AS non_defaults
              FROM binned GROUP BY ALL)),
    evidence AS (
        SELECT feature, bin, defaults, non_defaults,
               CASE WHEN d + g IS NULL THEN NULL WHEN d = 0 THEN '-inf'::DOUBLE
                    WHEN g = 0 THEN 'inf'::DOUBLE ELSE ln(d / g) END AS woe,
               (d - g) * woe AS iv_term
        FROM shares),
    weights AS MATERIALIZED (
        SELECT place, feature, woe
        FROM cells LEFT JOIN binned USING (place, feature) LEFT JOIN evidence USING (feature, bin)
        QUALIFY count(*) OVER (PARTITION BY place) = 9)
"""

_ENCODED_FEATURES = (
    "ltv_time",
    "interest_rate_time",
    "fico_orig_time",
    "hpi_time",
    "gdp_time",
    "uer_time",
    "ltv_orig_time",
    "retype_co_orig_time",
    "retype_pu_orig_time",
)

WEIGHTS_OF_EVIDENCE = f"{_WOE_CTE} SELECT * FROM evidence"

ENCODED_PANEL = f"""
    {_WOE_CTE}
    SELECT id, obs_time, default_time,
           {", ".join(f"max(woe) FILTER (feature = '{f}') AS {f}_woe" for f in _ENCODED_FEATURES)}
    FROM numbered JOIN weights USING (place)
    GROUP BY place, id, obs_time, default_time
"""

INFORMATION_VALUES = f"""
    {_WOE_CTE}
    SELECT *, CASE WHEN iv > 0.3 THEN 'strong' WHEN iv >= 0.1 THEN 'moderate'
                   WHEN iv >= 0.02 THEN 'weak' WHEN iv < 0.02 THEN 'too_low' END AS strength,
           row_number() OVER (ORDER BY iv DESC NULLS LAST, feature)::INT AS iv_rank
    FROM (SELECT feature, sum(defaults + non_defaults)::BIGINT AS n, count(*)::INT AS n_bins,
                 sum(iv_term) AS iv
          FROM evidence GROUP BY feature)
"""

WEIGHT_CORRELATIONS = f"""
    {_WOE_CTE},
    finite AS (
        SELECT place, feature, if(isfinite(woe), woe, NULL) AS woe
        FROM weights WHERE feature NOT LIKE 'retype%')
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.woe + b.woe) AS n,
           nullif(corr(a.woe, b.woe), 'NaN'::DOUBLE) AS correlation
    FROM finite a JOIN finite b USING (place)
    GROUP BY ALL
"""

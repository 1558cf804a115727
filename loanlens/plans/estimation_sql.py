"""DuckDB reference queries for loss profiles and gradient descent paths."""

_LOSSES = """
    SELECT ltv_time / 100 AS x, lgd_time AS y FROM loan_panel
    WHERE default_time = 1 AND res_time + lgd_time + ltv_time IS NOT NULL
"""

_CREDIT_SCORES = """
    SELECT fico_orig_time AS x, default_time AS y, count(*) AS copies FROM loan_panel
    WHERE default_time + fico_orig_time IS NOT NULL GROUP BY ALL
"""

_SQUARED_ERROR = "(SELECT avg(pow(y - beta * x, 2)) FROM losses)"

_CROSS_ENTROPY = """
    (SELECT sum(copies * ln(1 + exp((1 - 2 * y) * beta * x))) / sum(copies) FROM scores)
"""

LOSS_PROFILES = f"""
    WITH losses AS ({_LOSSES}), scores AS ({_CREDIT_SCORES})
    SELECT * FROM (
        SELECT 'mse' AS loss, *, (SELECT count(*) FROM losses) AS n, {_SQUARED_ERROR} AS cost
        FROM (SELECT range::INT AS candidate, range / 100 AS beta FROM range(100))
        UNION ALL
        SELECT 'cross_entropy', *, (SELECT sum(copies)::BIGINT FROM scores), {_CROSS_ENTROPY}
        FROM (SELECT range::INT AS candidate, range / 1000 AS beta FROM range(-10, 10)))
    WHERE n > 0
"""

LINEAR_DESCENT_PATH = f"""
    WITH RECURSIVE losses AS MATERIALIZED ({_LOSSES}),
    walk(step, beta) AS (
        SELECT 0, 0.1e0 WHERE EXISTS (FROM losses)
        UNION ALL
        SELECT step + 1, beta - 0.01e0 * (SELECT avg(-2 * x * (y - beta * x)) FROM losses)
        FROM walk WHERE step < 999)
    SELECT step, beta, {_SQUARED_ERROR} AS cost FROM walk
"""

LOGISTIC_DESCENT_PATH = f"""
    WITH RECURSIVE scores AS MATERIALIZED ({_CREDIT_SCORES}),
    walk(step, beta) AS (
        SELECT 0, -0.02e0 WHERE EXISTS (FROM scores)
        UNION ALL
        SELECT step + 1, beta - 1e-5 * (
            SELECT sum(copies * x * (1 / (1 + exp(-beta * x)) - y)) / sum(copies) FROM scores)
        FROM walk WHERE step < 999)
    SELECT step, beta, {_CROSS_ENTROPY} AS cost FROM walk
"""

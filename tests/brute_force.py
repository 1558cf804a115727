"""Naive single-machine reference implementations that share no code with the library."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

SPARSE_STATES = "AL AK AR ND SD MT DE WV VT ME NE NH MS VI DC PR nan".split()

normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2, otypes=[float])
normal_quantile = np.vectorize(
    lambda p: NormalDist().inv_cdf(p) if 0 < p < 1 else math.nan, otypes=[float]
)


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def add_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), np.asarray(x, dtype=float)])


def standardize(
    df: pd.DataFrame, reference: pd.DataFrame | None = None
) -> pd.DataFrame:
    reference = df if reference is None else reference
    return (df - reference.mean()) / reference.std(ddof=0).where(
        reference.nunique() > 1, 1
    )


def zero_small_p_values(p):
    return np.where(np.asarray(p, dtype=float) < 1e-9, 0.0, p)


def fit_glm_irls(x, y, link: str = "logit") -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a GLM with IRLS and return its coefficients, standard errors and log-likelihood."""
    x = add_intercept(x)
    y = np.asarray(y, dtype=float)
    scale = np.abs(x).max(axis=0)
    x, beta = x / scale, np.zeros(x.shape[1])
    for _ in range(100):
        eta = x @ beta
        p = sigmoid(eta) if link == "logit" else normal_cdf(eta)
        dp_deta = (
            p * (1 - p)
            if link == "logit"
            else np.exp(-(eta**2) / 2) / math.sqrt(2 * math.pi)
        )
        std_dev = np.sqrt(p * (1 - p))
        weighted_x = x * (dp_deta / std_dev)[:, None]
        step = np.linalg.lstsq(weighted_x, (y - p) / std_dev)[0]
        beta = beta + step
        if np.abs(step).max() < 1e-11:
            break
    std_errors = np.sqrt(np.diag(np.linalg.inv(weighted_x.T @ weighted_x)))
    return beta / scale, std_errors / scale, -log_loss(p, y) * len(y)


def fit_predict_logit(
    train: pd.DataFrame, features, test: pd.DataFrame | None = None
) -> np.ndarray:
    """Fit a logit model on ``train`` and predict PDs for ``test``, or for ``train`` if omitted."""
    beta = fit_glm_irls(train[list(features)], train.default_time)[0]
    return sigmoid(
        add_intercept((train if test is None else test)[list(features)]) @ beta
    )


def log_loss(p, y) -> float:
    return -np.log(np.maximum(np.where(np.asarray(y) == 1, p, 1 - p), 1e-15)).mean()


def auc(p, y) -> float:
    p, y = np.asarray(p), np.asarray(y)
    negatives = np.sort(p[y == 0])
    if not (len(negatives) and y.any()):
        return math.nan
    doubled_ranks = np.searchsorted(negatives, p[y == 1]) + np.searchsorted(
        negatives, p[y == 1], "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the beta CDF as a hypergeometric series, using symmetry to ensure convergence."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    term, total, k = 1.0, 1.0, 0
    while term > 1e-18 * total:
        term *= x * (a + b + k) / (a + 1 + k)
        total, k = total + term, k + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a


def binomial_at_least(count: int, n: int, p: float) -> float:
    if count == 0 or p in (0, 1):
        return float(count == 0 or p == 1)
    k = np.arange(count, n + 1)
    lgamma = np.vectorize(math.lgamma)
    log_binom_coef = math.lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    return np.exp(log_binom_coef + k * math.log(p) + (n - k) * math.log1p(-p)).sum()


def t_two_sided(t: float, dof: int) -> float:
    return beta_cdf(dof / (dof + t * t), dof / 2, 0.5)


def chi_square_tail(x: float, dof: int) -> float:
    tail = math.erfc(math.sqrt(x / 2)) if dof % 2 else 0.0
    for k in np.arange(dof % 2 / 2, dof / 2):
        tail += math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
    return tail


def quantile_edges(values, bins: int) -> np.ndarray:
    """Return distinct quantile bin edges, computing positions with exact integer arithmetic."""
    sorted_values = np.sort(np.asarray(values, dtype=float))
    lower, remainder = np.divmod(np.arange(bins + 1) * (len(sorted_values) - 1), bins)
    return np.unique(
        sorted_values[lower]
        + remainder
        / bins
        * (sorted_values[lower + (remainder > 0)] - sorted_values[lower])
    )


def compute_report_metrics(predictions, outcomes, continuous: bool = False) -> dict:
    """Compute the validation report metrics."""
    p = np.asarray(predictions, dtype=float)
    y = np.asarray(outcomes, dtype=float)
    labels = (y >= min(y.mean(), y.max())).astype(int) if continuous else y
    n = len(y)
    n_positive = int(labels.sum())
    mse = ((p - y) ** 2).mean()
    in_range = min(p.min(), y.min()) >= 0 and max(p.max(), y.max()) <= 1
    return {
        "n": n,
        "mean_outcome": y.mean(),
        "mean_fit": p.mean(),
        "auc": auc(p, labels) if in_range else None,
        "r2_ols": np.corrcoef(p, y)[0, 1] ** 2 if np.ptp(p) and np.ptp(y) else None,
        "r2": 1 - mse / y.var() if np.ptp(y) else None,
        "rmse": math.sqrt(mse),
        "log_loss": log_loss(p, labels) if in_range else None,
        "binomial_p": binomial_at_least(n_positive, n, p.mean()) if in_range else None,
        "jeffreys_p": (
            beta_cdf(p.mean(), n_positive + 0.5, n - n_positive + 0.5)
            if in_range
            else None
        ),
    }


def with_liquidity(
    panel: pd.DataFrame, min_house_value: float | None = None
) -> pd.DataFrame:
    growth = 1 + panel.interest_rate_time / 400
    term_growth = growth ** (panel.mat_time - panel.orig_time)
    elapsed_growth = growth ** (panel.obs_time - panel.orig_time)
    scheduled_balance = (
        panel.balance_orig_time
        * (term_growth - elapsed_growth)
        / (term_growth - 1).replace(0, np.nan)
    )
    house_value = (
        100 * panel.balance_orig_time / panel.ltv_orig_time.replace(0, np.nan)
    ).clip(min_house_value)
    cep = (scheduled_balance - panel.balance_time) / house_value.replace(0, np.nan)
    return panel.assign(cep_time=cep, equity_time=1 - panel.ltv_time / 100)


def rate_matrix(df: pd.DataFrame) -> pd.DataFrame:
    df = df[~df.state_orig_time.isin(SPARSE_STATES)]
    return (
        df.groupby(["obs_time", "state_orig_time"])
        .default_time.mean()
        .unstack()
        .fillna(0)
    )


def pca_scores(
    matrix: pd.DataFrame, train: pd.DataFrame
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the top five principal component scores and all covariance matrix eigenvalues."""
    variances, components = np.linalg.eigh(np.cov(standardize(train).T, ddof=0))
    components = components[:, ::-1][:, :5]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), range(5)]
    )
    return standardize(matrix, train) @ components, variances[::-1]


def build_pd_features(panel: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the lagged state factors and the unscaled feature table for the PD models."""
    required_cols = [
        "obs_time",
        "default_time",
        "ltv_time",
        "fico_orig_time",
        "cep_time",
    ]
    df = with_liquidity(panel).dropna(subset=required_cols)
    df = df[~df.state_orig_time.isin(SPARSE_STATES)]
    matrix = rate_matrix(df).reindex(sorted(df.obs_time.unique())).fillna(0)
    matrix = matrix.assign(period=matrix.index)
    factors = pca_scores(matrix, matrix.loc[:26])[0].shift(1).iloc[1:]
    factors = factors.rename(columns=lambda i: f"pca{i + 1}_1").reset_index()
    return factors, df.dropna(subset=["gdp_time"]).merge(factors, on="obs_time")


def linkage(ids, points: np.ndarray, method: str) -> list[tuple]:
    """Return (left, right, height, members) per merge, recomputing distances from the members."""
    order = np.argsort(np.asarray(ids))
    ids, points = np.asarray(ids)[order], np.asarray(points)[order]
    point_dists = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    linkage_fn = {"single": np.min, "complete": np.max, "average": np.mean}[method]
    members = {i: [i] for i in range(len(ids))}
    cluster_dists = point_dists + np.tril(np.full_like(point_dists, np.inf))
    merges = []
    while len(members) > 1:
        is_closest = cluster_dists <= cluster_dists.min() * (
            1 + 1e-12 * (method == "average")
        )
        a, b = np.unravel_index(is_closest.argmax(), cluster_dists.shape)
        members[a] = members[a] + members.pop(b)
        merges.append((ids[a], ids[b], cluster_dists[a, b], ids[members[a]]))
        cluster_dists[b], cluster_dists[:, b] = np.inf, np.inf
        member_dists = point_dists[members[a]]
        for other in members.keys() - {a}:
            cluster_dists[min(a, other), max(a, other)] = linkage_fn(
                member_dists[:, members[other]]
            )
    return merges


def mst_edge_lengths(points: np.ndarray) -> np.ndarray:
    """Return the sorted edge lengths of the minimum spanning tree, using Prim's algorithm."""
    unvisited = points[1:]
    min_dists = np.full(len(points) - 1, np.inf)
    current = points[0]
    edge_lengths = []
    while len(unvisited):
        min_dists = np.minimum(min_dists, np.linalg.norm(unvisited - current, axis=1))
        nearest = min_dists.argmin()
        edge_lengths.append(min_dists[nearest])
        current = unvisited[nearest]
        unvisited = np.delete(unvisited, nearest, axis=0)
        min_dists = np.delete(min_dists, nearest)
    return np.sort(edge_lengths)


def assert_penalized_optimum(gradient, coef, reg_param: float, is_l1: bool) -> float:
    """Assert the optimality (KKT) conditions of an L1- or L2-penalised fit; return its penalty."""
    gradient, slopes = np.asarray(gradient), coef[1:]
    expected_gradient = -2 * reg_param * slopes
    if is_l1:
        expected_gradient = np.where(
            slopes,
            -reg_param * np.sign(slopes),
            gradient[1:].clip(-reg_param, reg_param),
        )
    np.testing.assert_allclose(gradient, [0, *expected_gradient], atol=1e-5)
    return reg_param * (np.abs(slopes).sum() if is_l1 else slopes @ slopes)

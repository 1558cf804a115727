"""Maximum-likelihood logit and probit models, with optional L1 and L2 penalties.

Newton's method needs about seven passes over the data. All models in one call share those
passes, each with its own features, row filter, link and penalty, so a nine-window backtest or a
regularisation path scans the data no more often than a single fit.
"""

import logging
import math
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.basis import linear_combination
from loanlens.functions.distributions import (
    TAIL_DENOMINATOR,
    TAIL_NUMERATOR,
    normal_cdf,
)
from loanlens.functions.scalars import logistic
from loanlens.functions.sqltext import double_array_literal, all_not_null, quote
from loanlens.models.design import (
    Design,
    factor_block,
    merge_factors,
    minimize_quadratic,
)
from loanlens.models.dummies import DummyCells
from loanlens.operators.blocks import weighted_blocks
from loanlens.runtime import create_local_df
from loanlens.sources.stored import Stored

logger = logging.getLogger(__name__)

MAX_STEPS = 80
MAX_HALVINGS = 30

# Newton's method stops when a full step would improve the objective by less than this per row.
_GAIN_TOLERANCE = 1e-20


@dataclass(frozen=True)
class GlmSpec:
    """A model to fit on the rows that match the SQL predicate ``where`` and have no null inputs.

    The objective is the summed negative log-likelihood + ``l1`` * sum(|slopes|) + ``l2`` *
    sum(slopes ** 2). Penalties apply to the features as given, so standardise them first.

    ``dummies`` maps each integer column to the levels encoded as ``<column>_<level>`` terms after
    the features. Unlisted levels form the reference category.
    """

    features: Sequence[str]
    where: str = "true"
    link: str = "logit"
    l1: float = 0.0
    l2: float = 0.0
    intercept: bool = True
    dummies: Mapping[str, Sequence[int]] = field(default_factory=dict)


@dataclass(frozen=True)
class GlmModel(Stored):
    """A fitted model. Per-term lists start with the intercept; ``None`` marks an undefined value.

    ``converged`` is false if there is no finite optimum, as with one class or separated classes.
    """

    features: list[str]
    link: str
    n: int
    coefficients: list[float | None]
    std_errors: list[float | None]
    log_likelihood: float | None = None
    objective: float | None = None
    converged: bool = False
    dummies: dict[str, list[int]] = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        """The names of the coefficients."""
        dummies = (
            f"{name}_{level}"
            for name, levels in self.dummies.items()
            for level in levels
        )
        return ["intercept", *self.features, *dummies]

    def linear_predictor(self) -> Column:
        """Return each row's score on the link scale; null if any feature is null."""
        score = linear_combination(
            self.coefficients[0], self.coefficients[1:], self.features
        )
        dummy_coefficients = iter(self.coefficients[1 + len(self.features) :])
        for name, levels in self.dummies.items():
            level_effects = double_array_literal(
                [0, *(next(dummy_coefficients) or 0 for _ in levels)]
            )
            score += F.expr(f"{level_effects}[{_level_index_sql(name, levels)}]")
        return score

    def transform(self, df: DataFrame, name: str = "fit") -> DataFrame:
        """Add the predicted probability as column ``name``."""
        probability = logistic(name) if self.link == "logit" else normal_cdf(name)
        return df.withColumn(name, self.linear_predictor()).withColumn(
            name, probability
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its coefficient and z-test."""
        rows = []
        for term, coefficient, std_error in zip(
            self.terms, self.coefficients, self.std_errors
        ):
            z = coefficient / std_error if std_error else None
            p_value = None if z is None else math.erfc(abs(z) / math.sqrt(2))
            rows.append(
                (term, self.n, coefficient, std_error, z, p_value, self.log_likelihood)
            )
        return create_local_df(
            spark,
            rows,
            "term string, n bigint, coef double, std_err double, z double, p_value double, "
            "log_likelihood double",
        )


def fit_logit(
    df: DataFrame, label: str, features: Sequence[str], tabulate: bool = False
) -> GlmModel:
    """Fit an unpenalised logit with an intercept, skipping rows with a null label or feature."""
    return fit_glms(df, label, [GlmSpec(features)], tabulate)[0]


def fit_glms(
    df: DataFrame, label: str, specs: Sequence[GlmSpec], tabulate: bool = False
) -> list[GlmModel]:
    """Fit several models of a 0/1 ``label`` in shared passes over the data.

    Set ``tabulate`` for low-cardinality features so that the data is scanned only once.
    """
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    encodings = [
        {_level_index_sql(*dummy): len(dummy[1]) for dummy in spec.dummies.items()}
        for spec in specs
    ]
    level_exprs = list(
        dict.fromkeys(expr for encoding in encodings for expr in encoding)
    )
    row_filters = [
        f"({spec.where}) AND {all_not_null(label, *spec.features, *spec.dummies)}"
        for spec in specs
    ]
    conditions = list(dict.fromkeys(row_filters))
    train_df = df.filter(" OR ".join(conditions)).selectExpr(
        f"{quote(label)} AS y",
        *(f"coalesce({quote(name)}, 0) AS x{i}" for i, name in enumerate(features)),
        *(
            f"IF({condition}, 1, 0) AS used{i}"
            for i, condition in enumerate(conditions)
        ),
        *(f"coalesce({expr}, 0) AS level{i}" for i, expr in enumerate(level_exprs)),
    )
    codes_offset = 1 + len(features) + len(conditions)
    layouts = [
        _BlockLayout(
            columns=(*(1 + features.index(name) for name in spec.features), 0),
            flag=1 + len(features) + conditions.index(row_filter),
            codes=tuple(codes_offset + level_exprs.index(expr) for expr in encoding),
            n_levels=tuple(encoding.values()),
        )
        for spec, row_filter, encoding in zip(specs, row_filters, encodings)
    ]
    with weighted_blocks(train_df, tabulate) as blocks:
        designs = _compute_designs(blocks, layouts)
        return _run_batched_fits(blocks, layouts, list(map(_fit, specs, designs)))


def logit_terms(margin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the per-row loss, negative gradient, and observed and expected second derivatives.

    The margin is the score for a default (label 1), and the negated score otherwise.
    """
    odds = np.exp(-np.abs(margin))
    loss = np.log1p(odds) - np.minimum(margin, 0)
    curvature = odds / (1 + odds) ** 2
    return loss, np.where(margin < 0, 1, odds) / (1 + odds), curvature, curvature


def probit_terms(margin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the probit equivalent of :func:`logit_terms`, numerically stable in the far tails."""
    abs_margin = np.abs(margin)
    ratio = np.polyval(TAIL_NUMERATOR, abs_margin) / np.polyval(
        TAIL_DENOMINATOR, abs_margin
    )
    gaussian = np.exp(-abs_margin * abs_margin / 2)
    hazard_if_wrong = 1 / (math.sqrt(2 * math.pi) * ratio)
    hazard_if_correct = gaussian / (math.sqrt(2 * math.pi) * (1 - gaussian * ratio))
    loss = np.where(
        margin < 0,
        abs_margin * abs_margin / 2 - np.log(ratio),
        -np.log1p(-gaussian * ratio),
    )
    slope = np.where(margin < 0, hazard_if_wrong, hazard_if_correct)
    return (
        loss,
        slope,
        np.clip(slope * (slope + margin), 0, 1),
        hazard_if_wrong * hazard_if_correct,
    )


_LIKELIHOOD_TERMS = {"logit": logit_terms, "probit": probit_terms}
_LINK_FUNCTIONS = {
    "logit": lambda p: math.log(p / (1 - p)),
    "probit": NormalDist().inv_cdf,
}


def _level_index_sql(name: str, levels: Sequence[int]) -> str:
    """Return SQL for the 1-based index of a row's level in ``levels``, or 0 if it is not listed."""
    return f"int(array_position({double_array_literal(levels)}, double({quote(name)})))"


class _BlockLayout(NamedTuple):
    """The indices of a model's features, label, row filter flag and level codes within a block."""

    columns: tuple[int, ...]
    flag: int
    codes: tuple[int, ...]
    n_levels: tuple[int, ...]


def _extract_model_data(block: np.ndarray, layout: _BlockLayout) -> tuple:
    """Return one model's features and label, frequency weights, and dummy cells if any."""
    data = block[[*layout.columns, *layout.codes, -1]]
    n_cols = len(layout.columns)
    if not block[layout.flag].all():
        data = data.compress(block[layout.flag] > 0, axis=1)
    cells = DummyCells.of(data[n_cols:-1], layout.n_levels) if layout.codes else None
    return data[:n_cols], data[-1], cells


def _compute_designs(blocks, layouts: Sequence[_BlockLayout]) -> list[Design]:
    def factor(
        columns: np.ndarray, counts: np.ndarray, cells: DummyCells | None
    ) -> tuple:
        return cells.factor(columns, counts) if cells else factor_block(columns, counts)

    distinct_layouts = list(dict.fromkeys(layouts))
    factored = blocks.reduce(
        lambda block: [
            factor(*_extract_model_data(block, layout)) for layout in distinct_layouts
        ],
        lambda left, right: list(map(merge_factors, left, right)),
    )
    factors = dict(zip(distinct_layouts, factored or []))
    return [
        Design.of(factors.get(layout), len(layout.columns) - 1 + sum(layout.n_levels))
        for layout in layouts
    ]


def _compute_derivatives(
    model_data: tuple, link: str, basis: np.ndarray, point: np.ndarray
) -> tuple:
    """Return a block's loss, gradient, Hessian and Fisher information in the given basis."""
    columns, counts, cells = model_data
    if cells:
        return _compute_derivatives_with_dummies(model_data, link, basis, point)
    x = basis[:, :1] + basis[:, 1:] @ columns[:-1]
    sign = 2 * columns[-1] - 1
    loss, slope, curvature, expected = _LIKELIHOOD_TERMS[link](sign * (point @ x))
    hessian = (x * (counts * curvature)) @ x.T
    information = hessian if expected is curvature else (x * (counts * expected)) @ x.T
    return counts @ loss, -(x @ (counts * sign * slope)), hessian, information


def _compute_derivatives_with_dummies(
    model_data: tuple, link: str, basis: np.ndarray, point: np.ndarray
) -> tuple:
    """Compute derivatives with dummies. Only the sums change basis, so features are centred for precision."""
    columns, counts, cells = model_data
    means = columns[:-1].sum(axis=1) / max(len(counts), 1)
    x = np.vstack([np.ones(len(counts)), columns[:-1] - means[:, None]])
    sign = 2 * columns[-1] - 1
    basis = np.column_stack([basis[:, : len(x)] @ [1, *means], basis[:, 1:]])
    loss, slope, curvature, expected = _LIKELIHOOD_TERMS[link](
        sign * cells.scores(x, point @ basis)
    )

    def compute_gram(weights: np.ndarray) -> np.ndarray:
        return basis @ cells.products(x, counts * weights) @ basis.T

    hessian = compute_gram(curvature)
    information = hessian if expected is curvature else compute_gram(expected)
    return (
        counts @ loss,
        -(basis @ cells.sums(x, counts * sign * slope)),
        hessian,
        information,
    )


def _run_batched_fits(
    blocks, layouts: Sequence[tuple], fits: Sequence[Generator]
) -> list[GlmModel]:
    """Run all fits to completion, batching their derivative requests into one pass per iteration."""
    models = {}
    responses = dict.fromkeys(range(len(fits)))
    while responses:
        requests = {}
        for i, response in responses.items():
            try:
                requests[i] = (layouts[i], *fits[i].send(response))
            except StopIteration as stop:
                models[i] = stop.value
        responses = dict(
            zip(requests, _evaluate_requests(blocks, list(requests.values())))
        )
    return [models[i] for i in range(len(fits))]


def _evaluate_requests(blocks, requests: list[tuple]) -> list:
    def evaluate_block(block: np.ndarray) -> list[tuple]:
        model_data = {
            layout: _extract_model_data(block, layout)
            for layout in {layout for layout, *_ in requests}
        }
        return [
            _compute_derivatives(model_data[layout], *request)
            for layout, *request in requests
        ]

    return blocks.reduce(evaluate_block) if requests else []


def _fit_null_model(
    spec: GlmSpec, design: Design, basis: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Compute the null model's parameters and derivatives from the design, without a data pass."""
    rate = min(max(design.label_mean, 1e-15), 1 - 1e-15)
    score = _LINK_FUNCTIONS[spec.link](rate) if spec.intercept else 0.0
    point = np.linalg.lstsq(basis.T, score * np.eye(basis.shape[1])[0], rcond=-1)[0]
    losses, slopes, _, (curvature, _) = _LIKELIHOOD_TERMS[spec.link](
        np.array([score, -score])
    )
    x = basis @ design.r[:, :-1].T
    constant = design.r[:, 0]
    label = design.r[:, -1]
    gradient = x @ (slopes[1] * (constant - label) - slopes[0] * label)
    information = curvature * x @ x.T
    return point, (
        design.n * losses @ (rate, 1 - rate),
        gradient,
        information,
        information,
    )


def _fit(spec: GlmSpec, design: Design) -> Generator[tuple, Sequence, GlmModel]:
    """Fit one model, yielding each point at which derivatives are needed from the data."""
    dummies = {name: list(levels) for name, levels in spec.dummies.items()}
    n_terms = 1 + len(spec.features) + sum(map(len, dummies.values()))
    penalized = bool(spec.l1 or spec.l2)
    terms = list(range(0 if spec.intercept else 1, n_terms))
    selected_terms = terms if penalized else design.independent(terms)
    if not design.n or not selected_terms:
        missing_estimates = [None] * n_terms, [None] * n_terms
        return GlmModel(
            list(spec.features),
            spec.link,
            design.n,
            *missing_estimates,
            dummies=dummies,
        )

    # Unpenalised fits are basis-invariant, and an orthonormal basis keeps steps well conditioned.
    basis = np.eye(n_terms)[selected_terms]
    if not penalized:
        basis = (
            math.sqrt(design.n) * np.linalg.inv(design.factor(selected_terms)).T @ basis
        )
    is_slope = np.array(selected_terms) > 0
    optimum = yield from _solve_proximal_newton(
        spec, design, basis, spec.l1 * is_slope, spec.l2 * is_slope
    )

    estimates = (optimum.point @ basis).tolist()
    variances = np.diag(
        basis.T @ np.linalg.pinv(optimum.information, hermitian=True) @ basis
    )
    is_singular = (
        not penalized and np.linalg.eigvalsh(optimum.information)[0] < 1e-12 * design.n
    )
    converged = optimum.settled and not is_singular
    if not converged:
        logger.warning("no finite optimum for %s", spec)
    return GlmModel(
        features=list(spec.features),
        link=spec.link,
        n=design.n,
        coefficients=[
            estimates[i] if i in selected_terms or i == 0 else None
            for i in range(n_terms)
        ],
        std_errors=[
            (
                math.sqrt(max(variances[i], 0))
                if i in selected_terms and not penalized
                else None
            )
            for i in range(n_terms)
        ],
        log_likelihood=-optimum.loss,
        objective=optimum.objective,
        converged=converged,
        dummies=dummies,
    )


class _SolverResult(NamedTuple):
    point: np.ndarray
    loss: float
    objective: float
    information: np.ndarray
    settled: bool


def _solve_proximal_newton(
    spec: GlmSpec, design: Design, basis: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> Generator[tuple, Sequence, _SolverResult]:
    """Run proximal Newton from the null model, with a step-halving line search."""
    point, (loss, gradient, hessian, information) = _fit_null_model(spec, design, basis)
    objective = loss
    for _ in range(MAX_STEPS):
        penalized_hessian = hessian + np.diag(2 * l2)
        target, inner_converged = minimize_quadratic(
            penalized_hessian, hessian @ point - gradient, l1, point
        )
        step = target - point
        if step @ penalized_hessian @ step <= _GAIN_TOLERANCE * design.n:
            point = point + step
            break
        for halvings in range(MAX_HALVINGS):
            trial = point + step / 2**halvings
            derivatives = yield spec.link, basis, trial
            trial_objective = derivatives[0] + l1 @ np.abs(trial) + l2 @ trial**2
            if trial_objective <= objective * (1 + 1e-12):
                point, objective, (loss, gradient, hessian, information) = (
                    trial,
                    trial_objective,
                    derivatives,
                )
                break
        else:
            break
    converged = inner_converged and bool(np.abs(step).max() < 1e-5)
    return _SolverResult(point, float(loss), float(objective), information, converged)


def score_with_selected_model(selector: str, models: dict[int, GlmModel]) -> Column:
    """Return the predicted probability from the logit chosen by the integer column ``selector``."""
    selector_col = F.col(selector)
    scores = (
        F.when(selector_col == value, model.linear_predictor())
        for value, model in models.items()
    )
    return logistic(F.coalesce(*scores))

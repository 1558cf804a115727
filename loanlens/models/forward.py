"""Walk-forward model selection: each fit is evaluated only on periods after its training data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from loanlens.models.glm import GlmModel, fit_logit
from loanlens.models.network import NetworkModel, NetworkSettings, fit_networks
from loanlens.models.shards import Dealing
from loanlens.operators.scaling import Scaler
from loanlens.runtime import create_local_df, run_concurrently
from loanlens.validation import select_valid_scores
from loanlens.validation.discrimination import auc

Model = GlmModel | NetworkModel

_FITS_SCHEMA = (
    "candidate string, cutoff int, n_train bigint, n_valid bigint, auc double, converged boolean, "
    "epochs int, hold_out double, settings struct<hidden_layers: array<int>, activation: string, "
    "solver: string, learning_rate: double, l2_strength: double, max_epochs: int, seed: bigint, "
    "patience: int>, is_best boolean"
)


@dataclass(frozen=True)
class ForwardSelection:
    """Compares named candidates (network settings, or ``None`` for a logit), scaling per training set."""

    label: str
    features: Sequence[str]
    key: Sequence[str]
    candidates: Mapping[str, NetworkSettings | None]
    dealing: Dealing = Dealing()

    def validate(
        self, df: DataFrame, cutoffs: Sequence[int], horizon: int
    ) -> DataFrame:
        """Return a row per candidate and cutoff. ``is_best`` flags the top mean ``auc`` (first if tied)."""
        tasks = (partial(self._validate_at, df, cutoff, horizon) for cutoff in cutoffs)
        fits = [
            fit
            for cutoff_fits in run_concurrently(df.sparkSession, *tasks)
            for fit in cutoff_fits
        ]

        def mean_auc(name: str) -> float:
            return fmean(
                [fit[4] for fit in fits if fit[0] == name and fit[4] is not None]
                or [-1]
            )

        best_name = max(self.candidates, key=mean_auc)
        return create_local_df(
            df.sparkSession, [(*fit, fit[0] == best_name) for fit in fits], _FITS_SCHEMA
        )

    def refit(self, df: DataFrame, name: str) -> tuple[Scaler, Model]:
        """Fit one candidate on all of ``df``, without a hold-out set."""
        scaler, models = self._fit(df, [name], early_stopping=False)
        return scaler, models[name]

    def _fit(
        self, df: DataFrame, names: Sequence[str], early_stopping: bool
    ) -> tuple[Scaler, dict[str, Model]]:
        scaler = Scaler.fit(df, self.features)
        fit_args = scaler.transform(df), self.label, scaler.outputs
        networks = {
            name: self.candidates[name] for name in names if self.candidates[name]
        }
        models = {name: fit_logit(*fit_args) for name in names if name not in networks}
        if networks:
            settings = list(networks.values())
            trained = fit_networks(
                *fit_args, self.key, settings, early_stopping, dealing=self.dealing
            )
            models |= zip(networks, trained)
        return scaler, models

    def _validate_at(self, df: DataFrame, cutoff: int, horizon: int) -> list[tuple]:
        train_df = df.filter(f"obs_time <= {cutoff}")
        scaler, models = self._fit(train_df, list(self.candidates), early_stopping=True)
        validation_df = df.filter(
            f"obs_time > {cutoff} AND obs_time <= {cutoff + horizon}"
        )
        scored_df = scaler.transform(validation_df)
        score_cols = [f"fit{i}" for i in range(len(models))]
        for score_col, model in zip(score_cols, models.values()):
            scored_df = model.transform(scored_df, score_col)
        unpivoted_df = scored_df.unpivot(self.label, score_cols, "model", "fit")
        valid_scores_df = select_valid_scores(unpivoted_df, outcome=self.label)
        aucs = dict(auc(valid_scores_df, ["model"]).collect())
        row_counts = (train_df.count(), validation_df.count())
        return [
            (
                name,
                cutoff,
                *row_counts,
                aucs.get(score_col),
                model.converged,
                *_get_training_metadata(model),
            )
            for score_col, (name, model) in zip(score_cols, models.items())
        ]


def _get_training_metadata(model: Model) -> tuple:
    if isinstance(model, GlmModel):
        return None, None, None
    return model.epochs, model.dealing.hold_out, asdict(model.settings)

"""Brute-force reference implementations of the training steps, one portfolio at a time."""

from dataclasses import dataclass
from decimal import Context, Decimal, localcontext
from functools import cache, cmp_to_key

import numpy as np
import pandas as pd

from closecast.operators.seeds import generate_all_triples
from tests.database import Database
from tests.made_up import lag_names


@dataclass(frozen=True)
class History:
    """A portfolio's date-indexed panel: named lags, labels and a flag for all-non-null measures."""

    lags: pd.DataFrame
    labels: pd.Series
    measured: pd.Series

    def head(self, n_rows: int) -> "History":
        return History(self.lags[:n_rows], self.labels[:n_rows], self.measured[:n_rows])

    def before(self, cutoff_date) -> "History":
        return self.head(int((self.lags.index < cutoff_date).sum()))

    def scaled_like(self, reference: "History") -> "History":
        is_constant = reference.lags.nunique() == 1
        mean = reference.lags.mean().mask(is_constant, reference.lags.min())
        scale = reference.lags.std(ddof=0).mask(is_constant, 1.0)
        return History((self.lags - mean) / scale, self.labels, self.measured)

    def features(self, names: list[str]) -> pd.DataFrame:
        def compute_feature(name: str):
            if name in self.lags:
                return self.lags[name].to_numpy()
            _, formula, seed = name.split("_")
            return derive_features(
                self.lags.to_numpy(), generate_all_triples()[[int(seed)]]
            )[:, 0, int(formula) - 1]

        return pd.DataFrame(
            {name: compute_feature(name) for name in names}, index=self.lags.index
        )

    def complete(self, names: list[str]) -> tuple[pd.DataFrame, pd.Series]:
        features = self.features(names)
        is_complete = (
            self.measured & self.lags.notna().all(axis=1) & features.notna().all(axis=1)
        )
        return features[is_complete], self.labels[is_complete]


@cache
def histories(market: Database) -> dict[int, History]:
    key = ["portfolio_id", "trade_date"]
    panel = market.table("aligned_panel").to_pandas().set_index(key).sort_index()
    lags = market.table("lag_features").to_pandas().set_index(key).sort_index().lags
    labels = (
        market.table("direction_labels").to_pandas().set_index(key).sort_index().target
    )
    return {
        portfolio_id: History(
            pd.DataFrame(
                np.stack(lags.loc[portfolio_id]),
                lags.loc[portfolio_id].index,
                lag_names(row),
            ),
            labels.loc[portfolio_id],
            panel.loc[portfolio_id].notna().all(axis=1),
        )
        for row in market.rows("portfolios")
        if (portfolio_id := row["portfolio_id"]) in panel.index
    }


def derive_features(lags: np.ndarray, triples: np.ndarray) -> np.ndarray:
    """Evaluate the three formulas on each triple, indexed by date, triple and formula."""
    a, b, c = (lags[:, triples[:, i]] for i in range(3))
    with np.errstate(all="ignore"):
        values = np.stack([(c - b) / (a - b), (a - b) * c, (a - c) / (b - c)], axis=2)
    return np.where(np.isfinite(values), values, np.nan)


def label_correlations(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's count and absolute label correlation over its non-null rows."""
    not_null = ~np.isnan(values)
    counts = not_null.sum(axis=0)
    deviations = []
    with np.errstate(all="ignore"):
        for matrix in (values, np.where(not_null, labels[:, None], np.nan)):
            has_variance = np.fmax.reduce(matrix) > np.fmin.reduce(matrix)
            deviations.append(
                np.where(
                    not_null & has_variance,
                    matrix - np.nansum(matrix, axis=0) / counts,
                    0,
                )
            )
        x, y = deviations
        return counts, abs(
            (x * y).sum(axis=0) / np.sqrt((x * x).sum(axis=0) * (y * y).sum(axis=0))
        )


@dataclass(frozen=True)
class SearchResult:
    counts: np.ndarray
    correlations: np.ndarray
    kept: dict[str, float]
    ranked: list[str]


def search(scaled_history: History) -> SearchResult:
    """Score all 150,000 candidates, keep the first per score above 0.11, and rank with the lags."""
    lags = scaled_history.lags.to_numpy()
    labels = scaled_history.labels.to_numpy()
    chunks = [
        label_correlations(
            derive_features(lags, triples).reshape(len(lags), -1), labels
        )
        for triples in np.array_split(generate_all_triples(), 1000)
    ]
    counts, correlations = map(np.concatenate, zip(*chunks))
    feature_by_score: dict[float, str] = {}
    for index, score in enumerate(np.round(correlations, 4)):
        if score > 0.11:
            feature_by_score.setdefault(score, f"feature_{index % 3 + 1}_{index // 3}")
    names = [*feature_by_score.values(), *scaled_history.lags]
    abs_corr = np.nan_to_num(
        label_correlations(scaled_history.features(names).to_numpy(), labels)[1], nan=-1
    )

    def compare_features(i: int, j: int) -> float:
        return (
            i - j
            if abs(abs_corr[i] - abs_corr[j]) <= 1e-12
            else abs_corr[j] - abs_corr[i]
        )

    ranked = [
        names[i] for i in sorted(range(len(names)), key=cmp_to_key(compare_features))
    ]
    return SearchResult(
        counts, correlations, {name: s for s, name in feature_by_score.items()}, ranked
    )


@cache
def request_histories(market: Database) -> dict[int, History]:
    """Return each request's unscaled history before its as-of date, omitting empty histories."""
    history_by_request = {
        row["request_id"]: histories(market)[row["portfolio_id"]].before(row["as_of"])
        for row in market.rows("training_requests")
        if row["portfolio_id"] in histories(market)
    }
    return {
        request_id: history
        for request_id, history in history_by_request.items()
        if len(history.labels)
    }


@cache
def request_searches(market: Database) -> dict[int, SearchResult]:
    return {
        request_id: search(h.scaled_like(h))
        for request_id, h in request_histories(market).items()
    }


def request_sample(market: Database, request_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features, in rank order, and the labels of a request's complete rows."""
    history = request_histories(market)[request_id]
    x, y = history.scaled_like(history).complete(
        request_searches(market)[request_id].ranked
    )
    return x.to_numpy(), y.to_numpy()


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[0] + x @ weights[1:]


def objective(x, y, weights, penalty="l2", c=0.001, intercept_penalized=True) -> float:
    z = margins(x, weights)
    penalized = weights[0 if intercept_penalized else 1 :]
    regularization = (
        abs(penalized).sum() if penalty == "l1" else penalized @ penalized / 2
    )
    return regularization + c * np.logaddexp(0, np.where(y, -z, z)).sum()


def solve_optimal_weights(
    x, y, penalty="l2", c=0.001, intercept_penalized=True
) -> np.ndarray:
    """Fit by damped Newton with the full Hessian, using ever tighter smooth approximations for L1."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty_mask = np.r_[intercept_penalized, np.ones(x.shape[1])]

    def compute_penalty_terms(w, smoothing):
        if penalty == "l2":
            return w * w / 2, w, np.ones_like(w)
        root = np.hypot(w, smoothing)
        bound = smoothing + root
        return bound - smoothing * np.log(bound), w / bound, smoothing / (root * bound)

    def compute_objective(w, smoothing):
        z = design @ w
        return (
            penalty_mask @ compute_penalty_terms(w, smoothing)[0]
            + c * np.logaddexp(0, np.where(y, -z, z)).sum()
        )

    w = np.zeros(design.shape[1])
    for smoothing in [1.0] if penalty == "l2" else 10.0 ** -np.arange(2, 14):
        for _ in range(200):
            p = np.exp(-np.logaddexp(0, -design @ w))
            _, slope, curvature = compute_penalty_terms(w, smoothing)
            gradient = penalty_mask * slope + c * design.T @ (p - y)
            hessian = (
                np.diag(penalty_mask * curvature)
                + c * (design.T * p * (1 - p)) @ design
            )
            step = np.linalg.solve(hessian, -gradient)
            if -gradient @ step < 1e-15 * max(1, compute_objective(w, smoothing)):
                w = w + step
                break
            while (
                compute_objective(w + step, smoothing)
                > compute_objective(w, smoothing) + 0.25 * gradient @ step
            ):
                step /= 2
            w = w + step
    return np.where(abs(w) < 1e-9, 0, w) if penalty == "l1" else w


def exact_minimum(x, y, penalty, c, intercept_penalized) -> float:
    """Return the minimum objective by damped Newton in Decimal, for small ill-conditioned problems."""
    to_decimal, log, exp, sqrt = map(
        np.vectorize, (Decimal, Decimal.ln, Decimal.exp, Decimal.sqrt)
    )
    signed_x = to_decimal(np.column_stack([np.ones(len(x)), x]) * (2 * y - 1)[:, None])
    penalty_mask, c = to_decimal(
        np.r_[intercept_penalized, np.ones(x.shape[1])]
    ), Decimal(c)

    def compute_penalty_terms(w, smoothing):
        if penalty == "l2":
            return w * w / 2, w, 1
        bound = smoothing + sqrt(w * w + smoothing * smoothing)
        return (
            bound - smoothing * log(bound),
            w / bound,
            smoothing / ((bound - smoothing) * bound),
        )

    def compute_objective(w, smoothing):
        z = signed_x @ w
        loss = log(1 + exp(-abs(z))) + (abs(z) - z) / 2
        return penalty_mask @ compute_penalty_terms(w, smoothing)[0] + c * loss.sum()

    with localcontext(Context(prec=80)):
        w = 0 * penalty_mask
        for smoothing in to_decimal(
            [1.0] if penalty == "l2" else 10.0 ** -np.arange(2, 14)
        ):
            while True:
                p_error = 1 / (1 + exp(np.minimum(signed_x @ w, Decimal(1000))))
                _, slope, curvature = compute_penalty_terms(w, smoothing)
                gradient = penalty_mask * slope - c * (p_error @ signed_x)
                hessian = (
                    np.diag(penalty_mask * curvature)
                    + c * (signed_x.T * p_error * (1 - p_error)) @ signed_x
                )
                augmented = np.column_stack([hessian, -gradient])
                for row in range(len(w)):
                    pivot = augmented[row] / augmented[row, row]
                    augmented -= np.outer(augmented[:, row], pivot)
                    augmented[row] = pivot
                step, current_objective = augmented[:, -1], compute_objective(
                    w, smoothing
                )
                if -gradient @ step < Decimal("1e-45"):
                    break
                while (
                    compute_objective(w + step, smoothing)
                    > current_objective + gradient @ step / 4
                ):
                    step = step / 2
                w = w + step
        return float(current_objective)


def accuracy(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return float(((margins(x, weights) >= 1e-9) == y).mean())


def has_both_labels(y: np.ndarray) -> bool:
    return len(set(y)) == 2


def split_folds(n_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return training and validation indices for four folds over the first 90% of rows."""
    n_train = 9 * n_rows // 10
    fold_ids = np.repeat(
        range(4), [n_train // 4 + (fold < n_train % 4) for fold in range(4)]
    )
    return [
        (np.flatnonzero(fold_ids != fold), np.flatnonzero(fold_ids == fold))
        for fold in range(4)
    ]


@dataclass(frozen=True)
class CrossValidationResult:
    models: list[np.ndarray]
    accuracies: list[float]
    test_accuracies: list[float]
    metrics: dict[str, float]


def cross_validate(
    x: np.ndarray, y: np.ndarray, **hyperparams
) -> CrossValidationResult | None:
    """Run 4-fold cross-validation. Return None for an empty fold or single-class training split."""
    splits = split_folds(len(y))
    n_train = 9 * len(y) // 10
    if n_train < 4 or not all(has_both_labels(y[train_idx]) for train_idx, _ in splits):
        return None
    models = [
        solve_optimal_weights(x[train_idx], y[train_idx], **hyperparams)
        for train_idx, _ in splits
    ]
    val_accuracies = [
        accuracy(x[val_idx], y[val_idx], model)
        for (_, val_idx), model in zip(splits, models)
    ]
    test_accuracies = [accuracy(x[n_train:], y[n_train:], model) for model in models]
    metrics = {
        "mean_accuracy": np.mean(val_accuracies),
        "std_accuracy": np.std(val_accuracies),
        "train_accuracy": accuracy(x[:n_train], y[:n_train], models[-1]),
        "test_accuracy": test_accuracies[-1],
    }
    return CrossValidationResult(models, val_accuracies, test_accuracies, metrics)


def get_weights(row) -> np.ndarray:
    return np.array([row.intercept, *row.coefficients])

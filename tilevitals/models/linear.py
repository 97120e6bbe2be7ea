"""Fit linear models on a stored design matrix, or on a DataFrame with the `inputs` vector from `scoring.with_inputs`.

Each model type uses a single solver regardless of the number of rows and inputs. The caller sets the stopping criteria,
and every fit reports its actual gradient, so `converged` does not depend on why the solver terminated.
"""

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.kernels.arrays import to_matrix
from tilevitals.models.design import Design, as_design
from tilevitals.models.moments import (
    Covariance,
    Rotation,
    sum_batch_matrices,
    principal_axes,
    random_orthonormal_directions,
)
from tilevitals.models.network import Model, Network
from tilevitals.operators.profiles import class_weights
from tilevitals.session import run_concurrently

# Intercept for classes with no training rows. It is finite but gives a softmax probability of exactly 0.
ABSENT_CLASS_LOGIT = -1e4
PLATEAU_MARGIN = 10
# Along an axis with a smaller sum of squares, the L2 penalty dominates the data term.
MIN_STRONG_SUM_OF_SQUARES = 4


class ConvergenceWarning(UserWarning):
    """Issued when a fit ends with a gradient above its tolerance."""


@dataclass(frozen=True)
class LogisticConfig:
    """Settings for minimising `c * sum(weight * loss) + sum(coefficient**2) / 2`, or just the loss if `c` is None.

    Intercepts are not penalised. A fit has converged if no partial derivative, divided by `c` and the number of
    rows, exceeds `tol`.
    """

    c: float | None = 1.0
    max_iter: int = 1000
    tol: float = 1e-4


@dataclass(frozen=True)
class LeastSquaresConfig:
    """Settings for minimising the mean squared error, with one fit per ridge penalty on the standardised coefficients.

    A fit has converged if its gradient norm is at most `tol` times that of the intercept-only model.
    """

    ridges: tuple[float, ...] = (0.0,)
    max_iter: int = 1000
    tol: float = 1e-9


@dataclass(frozen=True)
class FitResult:
    model: Model
    settings: dict
    objective: float = 0.0
    gradient: float = 0.0
    iterations: int = 0

    @property
    def converged(self) -> bool:
        return self.gradient <= self.settings["tol"]

    def report(self) -> dict:
        """Return the fit settings and convergence metrics."""
        metrics = {
            "objective": self.objective,
            "gradient": self.gradient,
            "iterations": self.iterations,
        }
        return self.settings | metrics | {"converged": self.converged}


class ClassificationProblem(NamedTuple):
    """A classifier to fit. `class_weight` is `balanced`, `complement` or None for equal weights."""

    network: Network
    label: str = "label"
    class_weight: str | None = None
    settings: LogisticConfig = LogisticConfig()


class _RotatedDesign(NamedTuple):
    """Rows with rotated `inputs`. `reach` is an upper bound on the root mean square of each original input."""

    rows: DataFrame
    rotation: Rotation
    reach: float


def _zero_model(network: Network) -> Model:
    if network.convolutional or network.hidden or network.countries:
        raise ValueError(f"{network.name} is not a plain linear model")
    return Model(
        network, {name: np.zeros(shape) for name, shape in network.shapes().items()}
    )


def _checked(fits: list[FitResult]) -> list[FitResult]:
    for fit in fits:
        if not fit.converged:
            warnings.warn(
                f"A linear fit did not converge: {fit.report()}",
                ConvergenceWarning,
                stacklevel=3,
            )
    return fits


def fit_classifiers(
    data: Design | DataFrame, problems: Sequence[ClassificationProblem]
) -> list[FitResult]:
    """Fit multinomial logistic regressions concurrently on the same unscaled inputs, using MLlib's L-BFGS.

    The inputs are first rotated onto their principal axes. The loss and penalty are rotation-invariant, so the
    optimum is the same after rotating back, but convergence takes several times fewer passes.
    """

    def count_classes(df: DataFrame, problem: ClassificationProblem) -> list[Row]:
        labelled_df = df.where(
            F.col(problem.label).between(0, problem.network.n_outputs - 1)
        )
        return sorted(class_weights(labelled_df, problem.label).collect())

    with as_design(data, sum(problems[0].network.input_widths)) as design:
        spark = design.blocks.sparkSession
        classes = run_concurrently(
            spark,
            [partial(count_classes, design.rows(), problem) for problem in problems],
        )
        n_rows = max(sum(row.n for row in class_counts) for class_counts in classes)
        rotated = (
            _rotate_design(design.in_worthwhile_tasks(n_rows), n_rows)
            if n_rows
            else None
        )
        fits = run_concurrently(
            spark,
            [
                partial(_fit_classifier, rotated, *args)
                for args in zip(problems, classes)
            ],
        )
    return _checked(fits)


def _rotate_design(design: Design, n_rows: int) -> _RotatedDesign:
    """Rotate the inputs onto their high-variance principal axes only.

    The lowest-variance axis that can raise all remaining coordinates to `MIN_STRONG_SUM_OF_SQUARES` is placed last.
    """
    width = design.width
    directions = random_orthonormal_directions(width)
    mean, variance, products = Covariance(design).times(directions)
    axes, variances = principal_axes(directions, products)
    scaled_variances = n_rows * variances / MIN_STRONG_SUM_OF_SQUARES
    top_axes = axes[: max(1, np.count_nonzero(scaled_variances >= 1))]
    shift = max(1, np.count_nonzero(scaled_variances >= width - len(top_axes) + 1))
    rotation = Rotation(np.roll(top_axes, -shift, axis=0))
    return _RotatedDesign(
        design.map(rotation.apply, "inputs"),
        rotation,
        math.sqrt(1 + (variance + mean**2).max()),
    )


def _fit_classifier(
    design: _RotatedDesign | None, problem: ClassificationProblem, classes: list[Row]
) -> FitResult:
    network, label, class_weight, config = problem
    class_ids = [row[label] for row in classes]
    n_rows = sum(row.n for row in classes)
    model = _zero_model(network)
    settings = asdict(config) | {
        "class_weight": class_weight,
        "classes": class_ids,
        "n_train": n_rows,
    }
    coefficients = model.weights["fc.weight"]
    intercepts = model.weights["fc.bias"]
    intercepts[:] = ABSENT_CLASS_LOGIT
    intercepts[class_ids] = 0
    if len(class_ids) < 2:
        return FitResult(model, settings)

    c = config.c or 1.0
    weights = [
        row[f"{class_weight}_weight"] if class_weight else 1.0 for row in classes
    ]
    index = (
        F.array_position(
            literal_array(class_ids, "bigint"), F.col(label).cast("bigint")
        ).cast("int")
        - 1
    )
    weight = literal_array(weights, "double")[index]
    train_df = design.rows.where(index >= 0).select(
        "inputs", index.alias("label"), weight.alias("weight")
    )
    # MLlib minimises the weighted mean loss, so divide the penalty by `c` times the total sample weight.
    penalty = 1 / (c * np.dot(weights, [row.n for row in classes])) if config.c else 0.0
    solver = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=config.max_iter,
    )
    # MLlib's tolerance is relative to the loss and applies to scaled inputs. It also stops on a plateau. If it stops
    # too early despite the margin, refit with zero tolerance so that it runs until no step improves the objective.
    for tolerance in (
        config.tol / (PLATEAU_MARGIN * design.reach * math.log(len(class_ids) + 1)),
        0.0,
    ):
        lr_model = solver.setTol(tolerance).fit(
            train_df.withColumn("features", array_to_vector(F.col("inputs")))
        )
        rotated_coefs, intercepts[class_ids] = (
            lr_model.coefficientMatrix.toArray(),
            lr_model.interceptVector.toArray(),
        )
        coefficients[class_ids] = design.rotation.undo(rotated_coefs)
        loss, intercept_grad, coef_grad = _loss_and_gradients(
            train_df, rotated_coefs, intercepts[class_ids]
        )
        penalised_coefs = rotated_coefs if config.c else 0 * rotated_coefs
        gradients = np.c_[
            c * intercept_grad, design.rotation.undo(c * coef_grad + penalised_coefs)
        ]
        objective = c * loss + (penalised_coefs**2).sum() / 2
        grad_norm = np.abs(gradients).max() / (c * n_rows)
        fit = FitResult(
            model,
            settings,
            float(objective),
            float(grad_norm),
            lr_model.summary.totalIterations,
        )
        if fit.converged or fit.iterations >= config.max_iter:
            break
    return fit


def _loss_and_gradients(
    df: DataFrame, coefficients: np.ndarray, intercepts: np.ndarray
) -> tuple:
    """Return the total weighted loss and its gradients with respect to the intercepts and coefficients."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        inputs = to_matrix(batch["inputs"])
        weights = batch["weight"].to_numpy()[:, None]
        one_hot_labels = batch["label"].to_numpy()[:, None] == np.arange(
            len(intercepts)
        )
        logits = inputs @ coefficients.T + intercepts
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        errors = weights * (np.exp(log_probs) - one_hot_labels)
        return np.c_[
            -(weights * one_hot_labels * log_probs).sum(axis=0),
            errors.sum(axis=0),
            errors.T @ inputs,
        ]

    totals = sum_batch_matrices(df, compute_batch_sums)
    return totals[:, 0].sum(), totals[:, 1], totals[:, 2:]


def fit_regressors(
    data: Design | DataFrame,
    network: Network,
    settings: LeastSquaresConfig = LeastSquaresConfig(),
    label: str = "label",
) -> list[FitResult]:
    """Fit least squares with an intercept using conjugate gradients. All ridge penalties share each pass over the data.

    The solver is preconditioned with the inputs' principal axes, so a few hundred inputs need only one iteration.
    If inputs are collinear or outnumber the rows, it finds the minimum-norm standardised coefficients.
    """
    with as_design(data, sum(network.input_widths)) as design:
        return _checked(_fit_regressors(design, network, settings, label))


def _fit_regressors(
    design: Design, network: Network, settings: LeastSquaresConfig, label: str
) -> list[FitResult]:
    n_rows = design.rows().count()
    width = design.width
    limits = {"max_iter": settings.max_iter, "tol": settings.tol}
    param_grid = [
        {"ridge": ridge, **limits, "n_train": n_rows} for ridge in settings.ridges
    ]
    models = [_zero_model(network) for _ in param_grid]
    if not n_rows:
        return list(map(FitResult, models, param_grid))
    covariance = Covariance(design.in_worthwhile_tasks(n_rows), label)
    mean, variance, (label_covariance,) = covariance.times(np.eye(1, width + 1, width))
    scale = np.where(variance[:-1] > 0, variance[:-1], np.inf) ** -0.5

    def correlation_matvec(directions: np.ndarray) -> np.ndarray:
        return (
            covariance.times(np.pad(directions * scale, ((0, 0), (0, 1)))).products[
                :, :-1
            ]
            * scale
        )

    rhs, fits = label_covariance[:-1] * scale, []
    for model, params, solution, residual, iterations in zip(
        models,
        param_grid,
        *_solve_conjugate_gradient(correlation_matvec, rhs, settings),
    ):
        model.weights["fc.weight"][0] = solution * scale
        model.weights["fc.bias"][0] = mean[-1] - (solution * scale) @ mean[:-1]
        objective = variance[-1] - solution @ (rhs + residual)
        grad_norm = np.linalg.norm(residual) / (np.linalg.norm(rhs) or 1)
        fits.append(
            FitResult(
                model, params, float(objective), float(grad_norm), int(iterations)
            )
        )
    return fits


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, settings: LeastSquaresConfig
) -> tuple[np.ndarray, ...]:
    """Solve `(correlation + ridge * I) @ x = rhs` per ridge, returning solutions, residuals and iteration counts."""
    directions = random_orthonormal_directions(len(rhs))
    ridges = np.array(settings.ridges, float)[:, None]
    axes, variances = principal_axes(directions, matvec(directions))
    residuals = np.tile(rhs, (len(ridges), 1))
    iterations = np.zeros(len(ridges), int)
    solutions = np.zeros_like(residuals)
    search_dirs = np.zeros_like(residuals)
    prev_rho = np.ones_like(ridges)
    for _ in range(settings.max_iter):
        active = np.linalg.norm(residuals, axis=1) > settings.tol * np.linalg.norm(rhs)
        if not active.any():
            break
        residual = residuals[active]
        ridge = ridges[active]
        coords = residual @ axes.T
        preconditioned = coords / (variances + ridge) @ axes + (
            residual - coords @ axes
        ) / (variances[-1] + ridge)
        rho = (residual * preconditioned).sum(axis=1, keepdims=True)
        search_dir = preconditioned + rho / prev_rho[active] * search_dirs[active]
        product = matvec(search_dir) + ridge * search_dir
        step_size = rho / (search_dir * product).sum(axis=1, keepdims=True)
        solutions[active] += step_size * search_dir
        residuals[active], search_dirs[active], prev_rho[active] = (
            residual - step_size * product,
            search_dir,
            rho,
        )
        iterations += active
    return solutions, residuals, iterations

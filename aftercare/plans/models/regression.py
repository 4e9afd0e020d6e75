"""L2-regularized regression by Newton's method, with per-category coefficients and optional per-group effects.

MLlib would broadcast all group effects to every task, and needs hundreds of passes where Newton's
method needs about six. Each step is an aggregation. Each example has one category, so the Hessian is
diagonal except for a few dense rows and columns, and is solved in time linear in the number of categories.
The number of groups grows with the data, so their effects stay in a DataFrame: they are eliminated with
a Schur complement, and the reduced system is solved by matrix-free conjugate gradients.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercare.operators.skew import salted_join
from aftercare.sources.workspace import materialize

INTERCEPT = "intercept"

# Newton's method converges quadratically near the minimum, so a step this small leaves an error of about 1e-9.
STEP_TOLERANCE = 3e-5
_ROUNDOFF_TOLERANCE = 1e-10
_RELATIVE_RESIDUAL_TOLERANCE = 1e-4


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


class Family(NamedTuple):
    """A loss and its first two derivatives as SQL over ``total`` and ``label``, plus the link function."""

    loss: str
    residual: str
    weight: str
    link: Callable[[float], float]


LOGISTIC = Family(
    "greatest(total, 0) + log1p(exp(-abs(total))) - label * total",
    "1 / (1 + exp(-total)) - label",
    "1 / (2 + 2 * cosh(total))",
    lambda mean: (
        np.log(mean / (1 - mean)) if 0 < mean < 1 else np.copysign(np.inf, mean - 0.5)
    ),
)
LEAST_SQUARES = Family("power(total - label, 2) / 2", "total - label", "1D", float)


def logistic(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + F.exp(-score))


def build_coefficient_table(
    spark: SparkSession, terms: Sequence[str], coefficients: Sequence[float]
) -> DataFrame:
    """Build a model DataFrame with one ``coefficient`` per ``term``."""
    schema = pa.schema({"term": pa.string(), "coefficient": pa.float64()})
    return spark.createDataFrame(pa.table([terms, coefficients], schema=schema))


def with_score(
    df: DataFrame, model: DataFrame, feature_cols: Sequence[str], category_col: str
) -> DataFrame:
    """Add a ``score`` column using a model from :func:`build_coefficient_table`. Missing terms contribute zero."""
    weights = dict(model.filter(F.col("term").isin(INTERCEPT, *feature_cols)).collect())
    score = sum(
        (F.col(name) * weights.get(name, 0) for name in feature_cols),
        weights.get(INTERCEPT, 0),
    )
    joined = salted_join(
        df,
        model.withColumnRenamed("term", category_col),
        [category_col],
        "left",
        feature_cols,
    )
    return joined.select(
        *df.columns, (score + F.coalesce("coefficient", F.lit(0.0))).alias("score")
    )


def _array_literal(values: np.ndarray) -> str:
    return f"from_json('{json.dumps(values.tolist())}', 'array<double>')"


class _BlockHessian(NamedTuple):
    """A symmetric block matrix: dense ``corner`` for features, ``diagonal`` for categories, off-diagonal ``border``."""

    corner: np.ndarray
    border: np.ndarray
    diagonal: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self.corner)])
        return np.concatenate(
            [
                self.corner @ head + self.border @ tail,
                head @ self.border + self.diagonal * tail,
            ]
        )

    def solve(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self.corner)])
        scaled_border = self.border / self.diagonal
        head_solution = np.linalg.solve(
            self.corner - scaled_border @ self.border.T, head - scaled_border @ tail
        )
        return np.concatenate(
            [head_solution, (tail - head_solution @ self.border) / self.diagonal]
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    preconditioner: _BlockHessian,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = preconditioner.solve(rhs)
    sq_norm = initial_sq_norm = residual @ direction
    # In exact arithmetic, this would take at most one iteration per unknown.
    for _ in range(10 * len(rhs)):
        if sq_norm <= _RELATIVE_RESIDUAL_TOLERANCE**2 * initial_sq_norm:
            return solution
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = preconditioner.solve(residual)
        sq_norm, prev_sq_norm = residual @ preconditioned_residual, sq_norm
        direction = preconditioned_residual + sq_norm / prev_sq_norm * direction
    raise ConvergenceError("A Newton step could not be solved for")


class Regression:
    """Minimizes the total loss on ``label`` plus half the sum of squared coefficients, excluding the intercept.

    Args:
        train_df: The training data. Must be non-empty and, for ``LOGISTIC``, contain both classes.
        feature_cols: Numeric columns, each with one coefficient.
        category_col: A non-null string column with one coefficient per distinct value. The coefficients
            are held in one vector, so its cardinality must be bounded (single characters, for example).
    """

    def __init__(
        self,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        category_col: str,
        family: Family = LOGISTIC,
    ):
        category_stats = (
            train_df.groupBy(category_col)
            .agg(F.count("*"), F.sum("label"))
            .toArrow()
            .sort_by(category_col)
        )
        categories, row_counts, label_sums = category_stats.columns
        self.terms = [INTERCEPT, *feature_cols, *categories.to_pylist()]
        self.coefficients = np.zeros(len(self.terms))
        self.coefficients[0] = family.link(np.sum(label_sums) / np.sum(row_counts))
        self._factors = feature_cols
        self._values = ["1", *feature_cols]
        self._family = family
        term_indices = pa.table(
            {
                category_col: categories,
                "own_term": np.arange(len(self._values), len(self.terms), dtype="i4"),
            }
        )
        indexed = salted_join(
            train_df,
            train_df.sparkSession.createDataFrame(term_indices),
            [category_col],
            "inner",
            feature_cols,
        )
        self._examples = materialize(indexed)

    def fit(self, tolerance: float = STEP_TOLERANCE, max_steps: int = 200) -> Self:
        """Take Newton steps until one is below ``tolerance``, halving any step that increases the objective."""
        best_objective = np.inf
        for _ in range(max_steps):
            objective, gradient, hessian = self._evaluate()
            if objective <= best_objective * (1 + _ROUNDOFF_TOLERANCE):
                best_objective = objective
                best_coefficients = self.coefficients
                step_size = 1.0
                step, step_norm = self._aim(gradient, hessian)
            else:
                step_size /= 2
            self._move(best_coefficients - step_size * step, step_size)
            if step_norm < tolerance:
                return self
        raise ConvergenceError(f"The model did not settle in {max_steps} steps")

    def scored(self) -> DataFrame:
        """Return the training rows with the ``score`` from the shared terms and their group's ``effect``."""
        weights = _array_literal(self.coefficients)
        term_exprs = [
            f"{weights}[{term}] * {value}"
            for term, value in [*enumerate(self._values), ("own_term", "1")]
        ]
        return self._with_effects().withColumn("score", F.expr(" + ".join(term_exprs)))

    def _with_effects(self) -> DataFrame:
        return self._examples.withColumn("effect", F.lit(0.0))

    def _sums(self, *keys: str) -> DataFrame:
        """Aggregate the ``loss``, gradient entries ``slope_<i>`` and Hessian entries ``bend_<i>_<j>`` by key."""
        values = list(enumerate(self._values))
        agg_exprs = [
            f"sum({self._family.loss}) AS loss",
            *(f"sum(residual * {x}) AS slope_{i}" for i, x in values),
        ]
        agg_exprs += [
            f"sum(weight * {x} * {y}) AS bend_{i}_{j}"
            for i, x in values
            for j, y in values
        ]
        return (
            self.scored()
            .selectExpr(*keys, *self._factors, "label", "score + effect AS total")
            .selectExpr(
                "*",
                f"{self._family.residual} AS residual",
                f"{self._family.weight} AS weight",
            )
            .groupBy(*keys)
            .agg(*map(F.expr, agg_exprs))
        )

    def _evaluate(self) -> tuple[float, np.ndarray, _BlockHessian]:
        """Return the current objective, and its gradient and Hessian with respect to the shared terms."""
        return self._assemble(self._sums("own_term"))

    def _assemble(
        self, category_sums: DataFrame
    ) -> tuple[float, np.ndarray, _BlockHessian]:
        num_dense = len(self._values)
        sums = np.array(
            [
                column.to_numpy()
                for column in category_sums.toArrow().sort_by("own_term").columns[1:]
            ]
        )
        gradients = sums[1 : num_dense + 1]
        hessians = sums[num_dense + 1 :].reshape(num_dense, num_dense, -1)
        penalized = np.append(0, self.coefficients[1:])
        gradient = np.concatenate([gradients.sum(axis=1), gradients[0]]) + penalized
        corner = hessians.sum(axis=2) + np.diag([0] + [1] * (num_dense - 1))
        return (
            sums[0].sum() + penalized @ penalized / 2,
            gradient,
            _BlockHessian(corner, hessians[0], hessians[0, 0] + 1),
        )

    def _aim(
        self, gradient: np.ndarray, hessian: _BlockHessian
    ) -> tuple[np.ndarray, float]:
        """Return the Newton step for the shared terms at the last evaluated point, and its max norm."""
        step = hessian.solve(gradient)
        return step, np.abs(step).max()

    def _move(self, coefficients: np.ndarray, step_size: float) -> None:
        """Update the parameters to the result of the last Newton step scaled by ``step_size``."""
        self.coefficients = coefficients


class GroupedRegression(Regression):
    """Adds ``effects``: one per value of ``group_col``, each penalized by ``group_penalty * effect**2 / 2``."""

    def __init__(
        self,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        category_col: str,
        group_col: str,
        group_penalty: float,
        family: Family = LOGISTIC,
    ):
        super().__init__(train_df, feature_cols, category_col, family)
        self._group = group_col
        self._group_penalty = group_penalty
        self.effects: DataFrame | None = None
        self._derivatives: DataFrame | None = None
        self._steps: DataFrame | None = None

    def _with_effects(self) -> DataFrame:
        if self.effects is None:
            return super()._with_effects()
        return salted_join(
            self._examples, self.effects, [self._group], "inner", self._factors
        )

    def _evaluate(self) -> tuple[float, np.ndarray, _BlockHessian]:
        partial_sums = materialize(self._sums(self._group, "effect", "own_term"))
        cross_terms = ", ".join(
            f"({i} AS term, sum(bend_0_{i}) AS value)" for i in range(len(self._values))
        )
        # Compute each group effect's first and second derivatives, and its cross derivative with each shared term.
        self._derivatives = materialize(
            partial_sums.groupBy(self._group, "effect").agg(
                F.expr(f"sum(slope_0) + {self._group_penalty} * effect AS slope"),
                F.expr(f"sum(bend_0_0) + {self._group_penalty} AS curvature"),
                F.expr(
                    f"concat(array({cross_terms}), collect_list((own_term AS term, bend_0_0 AS value))) AS coupling"
                ),
            )
        )
        objective, gradient, hessian = self._assemble(
            partial_sums.groupBy("own_term").sum(*partial_sums.columns[3:])
        )
        sum_squared_effects = self._derivatives.selectExpr(
            "sum(effect * effect)"
        ).first()[0]
        return (
            objective + self._group_penalty * sum_squared_effects / 2,
            gradient,
            hessian,
        )

    @staticmethod
    def _coupled(step: np.ndarray) -> str:
        """Return SQL for the change in a group's gradient caused by a step in the shared terms."""
        return f"aggregate(coupling, 0D, (total, link) -> total + link.value * {_array_literal(step)}[link.term])"

    def _absorbed(self, gradient_sql: str) -> np.ndarray:
        """Return the Schur complement correction to the shared gradient for the given per-group gradient."""
        cross_terms = self._derivatives.selectExpr(
            f"{gradient_sql} / curvature AS moved", "inline(coupling)"
        )
        terms, values = (
            cross_terms.groupBy("term")
            .agg(F.expr("sum(value * moved)"))
            .toArrow()
            .columns
        )
        return np.bincount(terms, values, len(self.terms))

    def _aim(
        self, gradient: np.ndarray, hessian: _BlockHessian
    ) -> tuple[np.ndarray, float]:
        def schur_matvec(vector: np.ndarray) -> np.ndarray:
            return hessian.times(vector) - self._absorbed(self._coupled(vector))

        step = _solve_conjugate_gradient(
            schur_matvec, hessian, gradient - self._absorbed("slope")
        )
        group_step_sql = f"(slope - {self._coupled(step)}) / curvature AS step"
        self._steps = self._derivatives.selectExpr(
            self._group, "effect", group_step_sql
        )
        return step, max(
            np.abs(step).max(), self._steps.selectExpr("max(abs(step))").first()[0]
        )

    def _move(self, coefficients: np.ndarray, step_size: float) -> None:
        super()._move(coefficients, step_size)
        self.effects = self._steps.selectExpr(
            self._group, f"effect - {step_size}D * step AS effect"
        )

"""Linear and logistic ridge regression with support for one high-cardinality factor.

The number of vendors grows with the data, while countries, modes and months stay bounded. Given
the few *shared* effects, each vendor's effect depends only on its own lines. Each Newton iteration
is therefore a single pass in which tasks solve for their vendors and return the reduced system (a
Schur complement), which is then solved on the driver. The model is a table with one row per level.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.errors import ModelError
from ladinglab.functions.expressions import named_columns
from ladinglab.sources.scratch import materialize
from ladinglab.sources.shipping import distribute_library

# The shared system is solved in memory, so exceeding this many levels raises an error.
MAX_SHARED_LEVELS = 1000

# A fit has converged when no effect changes by more than this. Non-convergence raises an error.
TOLERANCE = 1e-6
_MAX_ITERATIONS = 200

INTERCEPT = "intercept"
_INTERCEPT_RIDGE = 1e-3
_QUANTILE = "quantile"
_EFFECTS_SCHEMA = pa.schema(
    {"factor": pa.string(), "level": pa.string(), "effect": pa.float64()}
)


@dataclass(frozen=True)
class Design:
    """Model specification. Null is treated as a regular level, and unseen levels have no effect."""

    group: str
    """The high-cardinality string column, which may have any number of levels."""

    categories: tuple[str, ...]
    """Low-cardinality string columns."""

    numbers: tuple[str, ...]
    """Numeric columns with one slope each. `INTERCEPT` represents a column of ones."""

    ridge: float
    logistic: bool = False

    @property
    def columns(self) -> list[str]:
        """The required input columns."""
        return [
            self.group,
            *self.categories,
            *(n for n in self.numbers if n != INTERCEPT),
        ]


class FitResult(NamedTuple):
    """The fitted `(factor, level, effect)` rows and the number of Newton iterations used."""

    effects: DataFrame
    iterations: int


def fit(lines: DataFrame, design: Design) -> FitResult:
    """Fit a model of `label`, first aggregating lines with identical features into weighted rows."""
    spark = lines.sparkSession
    distribute_library(spark)
    weighted_rows = lines.groupBy(*design.columns).agg(
        *named_columns(
            label="avg(double(label))", weight="double(count(*))", intercept="1D"
        )
    )
    # A group has at most one row per combination of shared levels and rounded numeric features.
    groups = materialize(
        weighted_rows.groupBy(design.group).agg(
            *named_columns(rows="collect_list(struct(*))")
        )
    )
    equations = _Equations(
        design, _collect_shared_levels(groups.selectExpr("inline(rows)"), design)
    )

    for iteration in range(1, _MAX_ITERATIONS):
        partial_sums = groups.mapInArrow(
            equations.partial_sums, "cell bigint, value double"
        )
        step_norm = equations.advance(
            partial_sums.groupBy("cell").sum("value").toArrow()
        )
        if not design.logistic or step_norm <= TOLERANCE:
            shared_effects = spark.createDataFrame(equations.shared_effects())
            group_effects = groups.mapInArrow(
                equations.group_effects, shared_effects.schema
            )
            return FitResult(group_effects.union(shared_effects), iteration)
    raise ModelError("The fit does not converge.")


def fit_log_quantiles(
    lines: DataFrame, design: Design, quantiles: Mapping[str, float]
) -> FitResult:
    """Fit the named `quantiles` of a positive `target`, for use with `predict_log_quantiles`.

    The model is log-linear, so effects are multiplicative. Each output is offset by its quantile
    of the training residuals, which also corrects for the influence of outliers on the mean.
    """
    lines = lines.selectExpr(*design.columns, "ln(target) AS label")
    effects, iterations = fit(lines, design)
    effects = materialize(effects)
    residuals = predict(effects, lines, design).selectExpr(
        "label - prediction AS error"
    )
    offsets = residuals.approxQuantile("error", list(quantiles.values()), 0.001)
    columns = [[_QUANTILE] * len(offsets), list(quantiles)[: len(offsets)], offsets]
    quantile_effects = lines.sparkSession.createDataFrame(
        pa.table(columns, schema=_EFFECTS_SCHEMA)
    )
    return FitResult(effects.union(quantile_effects), iterations)


def predict(effects: DataFrame, lines: DataFrame, design: Design) -> DataFrame:
    """Add a `prediction` column with the sum of each line's effects (log odds if logistic)."""
    slopes = effects.filter(F.col("factor").isin(*design.numbers)).collect()
    numeric_effect = sum(
        (F.lit(1) if f == INTERCEPT else F.col(f)) * slope for f, _, slope in slopes
    )
    lines = lines.withColumn("prediction", F.lit(0.0) + numeric_effect)
    for factor in (*design.categories, design.group):
        levels = effects.filter(F.col("factor") == factor).drop("factor")
        lookup = levels if factor == design.group else F.broadcast(levels)
        lines = (
            lines.join(lookup, F.expr(f"{factor} <=> level"), "left")
            .withColumn("prediction", F.expr("prediction + coalesce(effect, 0)"))
            .drop("level", "effect")
        )
    return lines


def predict_log_quantiles(
    effects: DataFrame, lines: DataFrame, design: Design, quantiles: Mapping[str, float]
) -> DataFrame:
    """Add a column for each of the fitted `quantiles`; null if the training set was empty."""
    offsets = dict(
        effects.filter(F.col("factor") == _QUANTILE).drop("factor").collect()
    )
    return predict(effects, lines, design).withColumns(
        {
            name: F.exp(F.col("prediction") + F.lit(offsets.get(name)))
            for name in quantiles
        }
    )


def _collect_shared_levels(df: DataFrame, design: Design) -> dict[str, pa.Array]:
    levels = df.unpivot([], list(design.categories), "factor", "level").distinct()
    levels_table = levels.limit(MAX_SHARED_LEVELS + 1).toArrow().sort_by("level")
    if len(levels_table) > MAX_SHARED_LEVELS:
        raise ModelError(
            f"{design.categories} have over {MAX_SHARED_LEVELS} levels in all."
        )
    return {
        factor: levels_table.filter(pc.field("factor") == factor)[
            "level"
        ].combine_chunks()
        for factor in design.categories
    }


class _Equations:
    """Newton solver that holds the current shared effects and processes batches of groups."""

    def __init__(self, design: Design, levels: dict[str, pa.Array]) -> None:
        self.design = design
        self.levels = levels | {
            column: pa.nulls(1, pa.string()) for column in design.numbers
        }
        self.factors = [
            factor
            for factor, factor_levels in self.levels.items()
            for _ in factor_levels
        ]
        self.shared = np.zeros(len(self.factors))

    def advance(self, sums: pa.Table) -> float:
        """Apply a Newton step from the aggregated `partial_sums` and return its undamped max norm."""
        num_shared = len(self.shared)
        system = np.zeros((num_shared, num_shared + 1))
        system.flat[sums[0].to_numpy()] = sums[1].to_numpy()
        penalties = [
            _INTERCEPT_RIDGE if f == INTERCEPT else self.design.ridge
            for f in self.factors
        ]
        step = np.linalg.solve(
            system[:, :-1] + np.diag(penalties), system[:, -1] - penalties * self.shared
        )
        step_norm = np.abs(step).max(initial=0)
        self.shared = self.shared + step / self._damping(step_norm)
        return step_norm

    def shared_effects(self) -> pa.Table:
        """Return the effect rows for the shared categorical and numeric features."""
        levels = pa.concat_arrays(list(self.levels.values()))
        return pa.table([self.factors, levels, self.shared], schema=_EFFECTS_SCHEMA)

    def group_effects(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the effect rows for each batch of groups."""
        for batch in batches:
            effects = self._solve_groups(batch, *self._terms(batch))[0]
            factor = [self.design.group] * len(batch)
            yield pa.record_batch(
                [factor, batch[self.design.group], effects], schema=_EFFECTS_SCHEMA
            )

    def partial_sums(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's nonzero Schur complement entries; the last column is the right-hand side."""
        num_shared = len(self.shared)
        system = np.zeros((num_shared, num_shared + 1))
        for batch in batches:
            group_indices, terms = self._terms(batch)
            _, residuals, curvatures = self._solve_groups(batch, group_indices, terms)
            cross_hessian = np.zeros((len(batch), num_shared))
            for indices, values in terms:
                np.add.at(system[:, -1], indices, residuals * values)
                np.add.at(cross_hessian, (group_indices, indices), curvatures * values)
                for other_indices, other_values in terms:
                    np.add.at(
                        system,
                        (indices, other_indices),
                        curvatures * values * other_values,
                    )
            group_hessian = np.bincount(group_indices, curvatures) + self.design.ridge
            system[:, :-1] -= cross_hessian.T / group_hessian @ cross_hessian
        yield pa.record_batch(
            {"cell": np.flatnonzero(system), "value": system[system != 0]}
        )

    def _terms(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list[tuple]]:
        """Return each row's group index and, per shared factor, its effect index and feature value."""
        rows, terms = batch["rows"].flatten(), []
        for factor, factor_levels in self.levels.items():
            start_index = self.factors.index(factor)
            column = rows.field(factor)
            if factor in self.design.numbers:
                terms.append((np.full(len(rows), start_index), column.to_numpy()))
            else:
                terms.append(
                    (start_index + pc.index_in(column, factor_levels).to_numpy(), 1.0)
                )
        return pc.list_parent_indices(batch["rows"]).to_numpy(), terms

    def _solve_groups(
        self, batch: pa.RecordBatch, group_indices: np.ndarray, terms: list[tuple]
    ):
        """Return the optimal group effects and each row's resulting weighted residual and curvature."""
        rows = batch["rows"].flatten()
        ridge = self.design.ridge
        labels = rows.field("label").to_numpy()
        weights = rows.field("weight").to_numpy()
        offsets = sum(self.shared[indices] * values for indices, values in terms)
        effects = np.zeros(len(batch))
        for _ in range(_MAX_ITERATIONS):
            predictions = offsets + effects[group_indices]
            derivative = 1.0
            if self.design.logistic:
                predictions = np.exp(-np.logaddexp(0, -predictions))
                derivative = predictions * (1 - predictions)
            residuals = weights * (labels - predictions)
            curvatures = weights * derivative
            gradient = np.bincount(group_indices, residuals) - ridge * effects
            steps = gradient / (np.bincount(group_indices, curvatures) + ridge)
            if np.abs(steps).max() <= TOLERANCE**1.5:
                return effects, residuals, curvatures
            effects += steps / self._damping(np.abs(steps))
        raise ModelError(f"The effects of {self.design.group} do not converge.")

    def _damping(self, step_norm):
        # Far from the optimum, a full step in the log odds could overshoot.
        return np.maximum(step_norm, 1) if self.design.logistic else 1

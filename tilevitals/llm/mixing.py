"""Mix a corpus to target token counts by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet the targets, entropy balancing picks those closest to a uniform rate of 1 in
relative entropy. The rates are exponentially tilted: `exp` of the sum of one Lagrange multiplier per target that the
document counts towards, up to a cap. The multipliers minimise a convex dual, solved with Newton's method. Spark
aggregates its value, gradient and Hessian over *cells*: groups of documents with equal values in all balanced columns.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilevitals.functions.columns import literal_array
from tilevitals.llm.documents import (
    document_id,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tilevitals.llm.workspace import Workspace
from tilevitals.operators.joins import broadcast_if_small
from tilevitals.operators.ordering import with_position

Amounts = dict[str | None, float]
WeightFunction = Callable[[Amounts], Amounts]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_TARGETS = 100_000
MAX_HESSIAN_ENTRIES = 1_000_000
MAX_EVALUATIONS = 200
TOLERANCE = 1e-9
# The dual has no curvature where rates are capped. Using this fraction of the uncapped curvature keeps steps finite.
MIN_CURVATURE = 1e-3
SAMPLE_KEY_BITS = 33
RADIX_BITS = 11


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles `pattern` over a column's values in code point order, nulls last."""
    return lambda sizes: dict(
        zip(sorted(sizes, key=lambda value: (value is None, value)), cycle(pattern))
    )


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each value in `weights`, defaulting to 0."""
    return lambda sizes: {value: weights.get(value, 0.0) for value in sizes}


def capped_targets(
    sizes: Amounts, weights: Amounts, budget: float, max_copies: int
) -> Amounts:
    """Allocate a budget by weight, capping each target at `max_copies` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    sorted_values = sorted(
        (value for value in sizes if weights[value] > 0),
        key=lambda v: sizes[v] / weights[v],
    )
    remaining_weights = np.cumsum(
        [weights[value] for value in reversed(sorted_values)]
    )[::-1]
    for value, remaining_weight in zip(sorted_values, remaining_weights):
        targets[value] = float(
            min(max_copies * sizes[value], budget * weights[value] / remaining_weight)
        )
        budget -= targets[value]
    return targets


def compute_mix(
    docs: DataFrame,
    weights: Mapping[str, WeightFunction],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `rate` and `copies`, plus `<column>_size` and `<column>_target` for each column in `weights`.

    Sizes are counted in words, delimited by ASCII whitespace. For each column, a budget of `share` times the total
    word count is split across its values by weight. Multiple columns, such as source and language, are balanced
    jointly, and conflicting targets raise an error. Null is treated as a regular value.

    `copies` is the rate rounded down or up deterministically, using a hash of seed, id and text. Among duplicate rows,
    only as many are rounded up as the cell needs, so its word count is off by at most half a document. A null or blank
    text has size 0 and is sampled like the rest of its cell; a value with a target of 0 gets no copies. Texts are not
    shuffled as long as the cells can be broadcast, except for duplicates that are rounded in both directions.
    """
    size = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")
    cell = F.array([F.col(name).cast("string") for name in weights])
    sample_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_id(), sanitize_text()), 64 - SAMPLE_KEY_BITS
    )
    with Workspace(docs.sparkSession) as workspace:
        rows = workspace.store(
            docs.select(
                cell.alias("cell"), size.alias("size"), sample_key.alias("ticket")
            )
        )
        cells = workspace.store(rows.groupBy("cell").agg(F.sum("size").alias("size")))
        sizes = [
            _sizes_by_value(cells, index, name) for index, name in enumerate(weights)
        ]
        targets = [
            capped_targets(
                value_sizes,
                weight_fn(value_sizes),
                share * sum(value_sizes.values()),
                max_copies,
            )
            for value_sizes, weight_fn in zip(sizes, weights.values())
        ]
        cells = workspace.store(_with_constraints(cells, sizes))
        flat_sizes, flat_targets = (
            [n for column in nested for n in column.values()]
            for nested in (sizes, targets)
        )
        dual = _DualProblem(
            cells, len(weights), np.array(flat_targets, float), max_copies
        )
        plans = _with_cutoffs(
            cells.withColumn("rate", dual.rate(dual.minimise())), rows, workspace
        )
        key = unique_column_name()
        plan = unique_column_name()
        row_num = unique_column_name()
        plans = broadcast_if_small(
            plans.select(F.col("cell").alias(key), F.struct("*").alias(plan))
        )
        joined = docs.join(plans, cell == F.col(key))
        cutoff = F.col(plan)["cutoff"]
        n_up = F.col(plan)["n_up"]
        ranked, is_tied = joined.withColumn(row_num, F.lit(0)), (
            sample_key == cutoff
        ) & (n_up > 0)
        if not plans.where(n_up > 0).isEmpty():
            ranked = ranked.where(~is_tied).union(
                _with_row_numbers(joined.where(is_tied), key, plan, row_num, workspace)
            )

    rate = F.col(plan)["rate"]
    constraints = F.col(plan)["constraints"]
    copies = F.floor(rate) + (
        (sample_key < cutoff) | (is_tied & (F.col(row_num) < n_up))
    ).cast("int")
    new_columns = [size.alias("size"), rate.alias("rate"), copies.alias("copies")]
    for index, name in enumerate(weights):
        new_columns.append(
            literal_array(flat_sizes, "bigint")[constraints[index]].alias(
                f"{name}_size"
            )
        )
        new_columns.append(
            literal_array(flat_targets, "double")[constraints[index]].alias(
                f"{name}_target"
            )
        )
    return with_struct_fields(ranked, F.struct(*new_columns)).drop(key, plan, row_num)


def resample(
    docs: DataFrame, weights: Mapping[str, WeightFunction], **options
) -> DataFrame:
    """Return the resampled corpus: each input row, unchanged, repeated by its `copies` from `compute_mix`."""
    row_col = unique_column_name()
    mixed = compute_mix(docs.withColumn(row_col, F.struct("*")), weights, **options)
    return mixed.select(F.inline(F.array_repeat(row_col, F.col("copies").cast("int"))))


def _sizes_by_value(cells: DataFrame, index: int, name: str) -> Amounts:
    totals = cells.groupBy(F.col("cell")[index].alias("value")).agg(F.sum("size"))
    rows = totals.orderBy("value").limit(MAX_TARGETS + 1).collect()
    if len(rows) > MAX_TARGETS:
        raise ValueError(
            f"{name} has more than {MAX_TARGETS} values to set targets for; group them first"
        )
    return dict(rows)


def _with_constraints(cells: DataFrame, sizes: Sequence[Amounts]) -> DataFrame:
    """Add `constraints`: for each column, the index of the cell's target in the flattened list of all targets."""
    index_cols, offset = [], 0
    for index, values in enumerate(sizes):
        lookup = cells.sparkSession.range(1).select(
            F.posexplode(literal_array(values, "string")).alias("at", "value")
        )
        index_cols.append(f"number_{index}")
        lookup = lookup.select((F.col("at") + offset).alias(index_cols[-1]), "value")
        cells = cells.join(
            F.broadcast(lookup), F.col("cell")[index].eqNullSafe(F.col("value"))
        ).drop("value")
        offset += len(values)
    return cells.select("cell", "size", F.array(index_cols).alias("constraints"))


@dataclass(frozen=True)
class _DualPoint:
    """The dual evaluated at given multipliers. `rows`, `columns` and `curvature` hold its Hessian in COO format."""

    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Solve for the step by conjugate gradients, lightly damped as every column's targets have the same sum."""
        n = len(self.gradient)
        on_diagonal = self.rows == self.columns
        diagonal = np.bincount(
            self.rows[on_diagonal], self.curvature[on_diagonal], n
        ).astype(float)
        diagonal[diagonal == 0] = 1
        step, residual = np.zeros(n), -self.gradient
        direction = residual / diagonal
        initial_error = error = residual @ direction
        for _ in range(2 * n):
            if error <= 1e-16 * initial_error:
                break
            hvp = (
                np.bincount(self.rows, self.curvature * direction[self.columns], n)
                + 1e-10 * diagonal * direction
            )
            step_size = error / (direction @ hvp)
            step = step + step_size * direction
            residual = residual - step_size * hvp
            previous_error = error
            error = residual @ (residual / diagonal)
            direction = residual / diagonal + error / previous_error * direction
        return step


@dataclass(frozen=True)
class _DualProblem:
    cells: DataFrame
    n_columns: int
    targets: np.ndarray
    max_copies: int

    def _tilt(self, multipliers: np.ndarray) -> Column:
        values = literal_array(multipliers.tolist(), "double")
        return sum(
            values[F.col("constraints")[index]] for index in range(self.n_columns)
        )

    def rate(self, multipliers: np.ndarray) -> Column:
        included = self._tilt((self.targets == 0).astype(float)) == 0
        return F.when(
            included,
            F.least(F.exp(self._tilt(multipliers)), F.lit(float(self.max_copies))),
        ).otherwise(0.0)

    def evaluate(self, multipliers: np.ndarray) -> _DualPoint:
        """Evaluate the dual in one Spark job, collecting only the sums for each pair of targets that share a cell."""
        excess_tilt = F.greatest(
            self._tilt(multipliers) - math.log(self.max_copies), F.lit(0.0)
        )
        pairs = [
            F.struct(
                F.col("constraints")[i].alias("row"),
                F.col("constraints")[j].alias("column"),
            )
            for i, j in combinations_with_replacement(range(self.n_columns), 2)
        ]
        words = F.col("size") * self.rate(multipliers)
        terms = self.cells.select(
            words.alias("words"), excess_tilt.alias("beyond"), F.inline(F.array(pairs))
        )
        sums = terms.groupBy("row", "column").agg(
            F.sum("words"),
            F.sum(F.col("words") * (1 + F.col("beyond"))),
            F.sum(
                F.col("words")
                * F.when(F.col("beyond") > TOLERANCE, MIN_CURVATURE).otherwise(1.0)
            ),
        )
        entries = sorted(sums.limit(MAX_HESSIAN_ENTRIES + 1).collect())
        if len(entries) > MAX_HESSIAN_ENTRIES:
            raise ValueError(
                f"More than {MAX_HESSIAN_ENTRIES} pairs of targets share documents; balance fewer values"
            )
        rows, columns, sampled_words, potential, curvature = (
            np.array(entries, float).reshape(-1, 5).T
        )
        rows, columns, on_diagonal = (
            rows.astype(int),
            columns.astype(int),
            rows == columns,
        )
        return _DualPoint(
            potential[on_diagonal].sum() / self.n_columns - multipliers @ self.targets,
            np.bincount(
                rows[on_diagonal], sampled_words[on_diagonal], len(self.targets)
            )
            - self.targets,
            np.append(rows, columns[~on_diagonal]),
            np.append(columns, rows[~on_diagonal]),
            np.append(curvature, curvature[~on_diagonal]),
        )

    def minimise(self) -> np.ndarray:
        """Find the optimal multipliers using damped Newton iterations with backtracking.

        Each step is applied as a relative change of the rates, `log(1 + step)`. This matches the Newton step to first
        order and avoids overshooting where rates must grow a lot. By duality, a value below `lower_bound` proves that
        the targets are infeasible.
        """
        multipliers = np.zeros(len(self.targets))
        damping = 1.0
        point = self.evaluate(multipliers)
        lower_bound = -point.value * max(
            TOLERANCE, self.max_copies * (math.log(self.max_copies) - 1 + TOLERANCE)
        )
        for _ in range(MAX_EVALUATIONS):
            if np.all(np.abs(point.gradient) <= TOLERANCE * self.targets):
                return multipliers
            if point.value < lower_bound:
                break
            step = point.newton_step()
            step *= damping / max(1.0, -step.min() / 0.99, step.max() / 100)
            trial_multipliers = multipliers + np.log1p(step)
            trial = self.evaluate(trial_multipliers)
            if trial.value <= point.value + 1e-12 * self.targets.sum():
                multipliers = trial_multipliers
                point = trial
                damping = min(1.0, 4 * damping)
            else:
                damping /= 4
        raise ValueError(
            f"The targets cannot all be met with at most {self.max_copies} copies of a document"
        )


def _with_cutoffs(cells: DataFrame, rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each cell's `cutoff`: documents with a lower sample key (`ticket`) have their rate rounded up.

    If only some of the documents tied at the cutoff are rounded up, `n_up` is their count; otherwise it is 0.
    The cutoff is found by radix selection on per-digit sums, so even the largest cell is never sorted.
    """
    deficit = (F.col("rate") - F.floor("rate")) * F.col("size")
    search = cells.select(
        "cell", deficit.alias("owed"), F.lit(0).cast("bigint").alias("digits")
    ).where("owed > 0")
    window = Window.partitionBy("cell").orderBy("digits")
    for shift in range(SAMPLE_KEY_BITS - RADIX_BITS, -1, -RADIX_BITS):
        candidates = rows.withColumn(
            "digits", F.shiftright("ticket", shift + RADIX_BITS)
        )
        candidates = candidates.join(
            broadcast_if_small(search.select("cell", "digits", "owed")),
            ["cell", "digits"],
        )
        by_digits = candidates.groupBy(
            "cell", "owed", F.shiftright("ticket", shift).alias("digits")
        )
        prior_size = F.sum("size").over(window) - F.col("size")
        sums = by_digits.agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        search = workspace.store(
            sums.withColumn("owed", F.col("owed") - prior_size).where(
                "owed > 0 AND owed <= size"
            )
        )
    n_up = F.floor(F.col("n") * F.col("owed") / F.col("size") + 0.5)
    cutoff = F.col("digits") + (n_up == F.col("n")).cast("int")
    cutoffs = search.select(
        "cell", cutoff.alias("cutoff"), (n_up % F.col("n")).alias("n_up")
    )
    return cells.join(cutoffs, "cell", "left").fillna(0, ["cutoff", "n_up"])


def _with_row_numbers(
    df: DataFrame, cell: str, plan: str, output_col: str, workspace: Workspace
) -> DataFrame:
    """Add a zero-based row number within each cell, ordered by a hash of the row and computed across many tasks."""
    row = F.struct("*")
    sort_cols = ["cell", "hash", "serial"]
    keyed = df.select(
        cell,
        F.xxhash64(F.to_json(row.dropFields(cell, plan))),
        F.monotonically_increasing_id(),
        row,
    )
    ranked = with_position(workspace.store(keyed.toDF(*sort_cols, "row")), sort_cols)
    offsets = broadcast_if_small(
        ranked.groupBy("cell").agg(F.min("position").alias("first"))
    )
    return ranked.join(offsets, "cell").select(
        "row.*", (F.col("position") - F.col("first")).alias(output_col)
    )

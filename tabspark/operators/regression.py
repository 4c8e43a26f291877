"""Least squares whose driver-side part is as small as the model, not as the data.

The sums that a least-squares problem needs are added up in each task and then
by Spark; only matrices of a few terms reach the driver.  ``TwoFactorOLS`` goes further
where one of two categorical columns has very many values: their coefficients are
eliminated from the system and come back as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.operators.encode import text_array

# Eigenvalues of a scaled system below this are rounding errors of zero.
NEGLIGIBLE = 1e-11
# Numbers in one dense block of a task.
BLOCK_CELLS = 4_000_000


def summed(rows: DataFrame, matrix: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the matrices of this ``shape`` that ``matrix`` makes of all batches of ``rows``."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        step = max(1, BLOCK_CELLS // shape[-1])
        for batch in batches:
            for start in range(0, len(batch), step):
                total += matrix(batch.iloc[start:start + step])
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "value": total.ravel()[cells]})

    out = np.zeros(shape)
    for row in rows.mapInPandas(per_task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out.flat[row["cell"]] = row["value"]
    return out


def solve_symmetric(system: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A solution of ``system @ x = right``, the system's pseudo-inverse, and a basis of what it leaves open.

    ``sizes`` are typical magnitudes of the diagonal, by which the system is scaled first.
    """
    scale = 1 / np.sqrt(np.where(sizes > 0, sizes, 1))
    values, vectors = np.linalg.eigh(system * scale[:, None] * scale)
    firm = values > NEGLIGIBLE * len(values)
    vectors = vectors * scale[:, None]
    inverse = (vectors[:, firm] / values[firm]) @ vectors[:, firm].T
    return inverse @ right, inverse, vectors[:, ~firm]


def term_effects(rows: DataFrame, vector: str, terms: list[str]) -> list[tuple[str, int, float | None, float | None]]:
    """``(term, rows, coefficient, standard error)`` of a least-squares fit, where ``rows`` counts values other than 0.

    ``vector`` holds the values of ``terms``, an intercept of 1 first, and then the label.  A term that other terms can
    stand in for has no coefficient of its own and gets nulls; so does every error where no degrees of freedom are left.
    """
    size = len(terms)

    def products(batch: pd.DataFrame) -> np.ndarray:
        values = np.stack(batch[vector].to_list())
        return np.vstack([values.T @ values, (values != 0).sum(axis=0)])

    sums = summed(rows.select(vector), products, (size + 2, size + 1))
    system, right, used = sums[:size, :size], sums[:size, size], sums[size + 1]
    beta, inverse, open_ = solve_symmetric(system, right, np.diag(system))
    own = np.linalg.norm(open_ * np.sqrt(np.maximum(np.diag(system), 1))[:, None], axis=1) < 1e-6
    free = used[0] - (size - open_.shape[1])
    variance = max(0.0, sums[size, size] - beta @ right) / free if free > 0 else None
    return [(term, int(used[k]), float(beta[k]) if own[k] else None,
             float(np.sqrt(variance * max(0.0, inverse[k, k]))) if own[k] and variance is not None else None)
            for k, term in enumerate(terms)]


class TwoFactorOLS:
    """Ordinary least squares with an intercept on two one-hot encoded columns.

    ``few`` has so few values that a matrix of their pairs fits the driver; ``many`` may have any
    number.  Each value but the smallest (in text order) has a coefficient.  For given coefficients of
    ``few``, the best one of a ``many`` value is the mean of what is left of its rows, so
    the driver only solves for those of ``few``.  Where several solutions fit equally well, as for values that
    never meet, the one of least norm is taken; a value without fitting rows gets 0.
    Rows with a null in either column or the label are not fitted.
    """

    def __init__(self, few: str, many: str, names: dict[str, str] | None = None):
        self.few, self.many, self.names = few, many, names or {}

    def fit(self, df: DataFrame, label: str, levels_from: DataFrame | None = None) -> "TwoFactorOLS":
        """Fit ``label``; the values to encode are those of ``levels_from``, by default those of ``df``."""
        known = df if levels_from is None else levels_from
        self.levels = sorted(r[0] for r in known.select(self.few).distinct().collect() if r[0] is not None)
        self.many_levels = known.select(self.many).distinct().where(F.col(self.many) > known.agg(F.min(self.many)).first()[0])
        size = max(1, len(self.levels))
        cells = df.select(self.few, self.many, F.col(label).cast("double").alias("_y")).dropna() \
            .groupBy(self.few, self.many).agg(F.count("_y").cast("double").alias("n"), F.sum("_y").alias("y")) \
            .withColumn("at", (F.array_position(text_array(self.levels), F.col(self.few)) - 1).cast("int"))

        whole, right = np.zeros((size, size)), np.zeros(size)
        for at, n, y in cells.groupBy("at").agg(F.sum("n"), F.sum("y")).collect():
            whole[0, 0] += n
            right[0] += y
            if at:
                whole[0, at] = whole[at, 0] = whole[at, at] = n
                right[at] = y

        # Of each value of ``many``: rows with each value of ``few``, at most ``size`` of them.
        groups = cells.join(self.many_levels, self.many, "left_semi").groupBy(self.many) \
            .agg(F.collect_list(F.struct("at", "n", "y")).alias("_cells"))

        def eliminated(batch: pd.DataFrame) -> np.ndarray:
            rows = np.repeat(np.arange(len(batch)), batch["at"].map(len))
            counts = np.zeros((len(batch), size + 1))
            counts[rows, np.concatenate(batch["at"].to_list())] = np.concatenate(batch["n"].to_list())
            counts[:, 0] = counts.sum(axis=1)
            counts[:, size] = batch["y"].map(sum)
            shares = counts / counts[:, :1]
            return np.stack([counts.T @ shares, shares.T @ shares])

        taken, norm = summed(groups.select("_cells.at", "_cells.n", "_cells.y"), eliminated, (2, size + 1, size + 1))
        system, right = whole - taken[:size, :size], right - taken[:size, size]
        beta, _, open_ = solve_symmetric(system, right, np.diag(whole))
        if open_.shape[1]:
            # The squared norm of all coefficients, those of ``many`` included, as a function of ``beta``.
            weight = np.eye(size) + norm[:size, :size]
            beta = beta + open_ @ np.linalg.solve(open_.T @ weight @ open_, open_.T @ (norm[:size, size] - weight @ beta))
        self.intercept, self.coef = float(beta[0]), [0.0, *map(float, beta[1:])]
        fitted = F.array(*[F.lit(self.intercept + b) for b in self.coef])
        left = F.aggregate("_cells", F.lit(0.0), lambda total, c: total + c["y"] - c["n"] * F.get(fitted, c["at"]))
        rows = F.aggregate("_cells", F.lit(0.0), lambda total, c: total + c["n"])
        self.effects = groups.select(self.many, (left / rows).alias("_effect"))
        return self

    def terms(self) -> DataFrame:
        """``(term, coefficient)`` rows: '(intercept)', and '<name>_<value>' for each encoded value."""
        name = lambda c: self.names.get(c, c)
        few = [("(intercept)", self.intercept)]
        few += [(f"{name(self.few)}_{v}", b) for v, b in zip(self.levels[1:], self.coef[1:])]
        many = self.many_levels.join(self.effects, self.many, "left").select(
            F.concat(F.lit(f"{name(self.many)}_"), self.many).alias("term"), F.coalesce("_effect", F.lit(0.0)).alias("coefficient"))
        return self.many_levels.sparkSession.createDataFrame(few, "term string, coefficient double").unionByName(many)

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the fitted value; values without a coefficient contribute 0."""
        at = F.array_position(text_array(self.levels), F.col(self.few)) - 1
        effect = F.coalesce(F.get(F.array(*map(F.lit, self.coef)), at.cast("int")), F.lit(0.0))
        return df.join(self.effects, self.many, "left") \
            .withColumn(out, F.lit(self.intercept) + effect + F.coalesce("_effect", F.lit(0.0))).drop("_effect")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MSE, RMSE, MAE and R² = 1 - SSE/SST (can be negative), one row.

    R² is null when the labels are constant.
    """
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                 F.sum(e * e).alias("_sse"), F.var_pop(y).alias("_var"))
    return agg.select("rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"))

"""One linear model per series, its scores and its reports.

Series are fitted through *factors*: the triangular factor of a QR decomposition
of some rows stands for them in any least-squares fit, and factors of two sets of
rows merge into that of both.  ``series_factors`` reduces a symbol's rows year by
year to factors of eleven short rows at most, and ``fit_linear`` merges these, so
no task holds a whole series and later rows can be added to an earlier fit.  The
solution is found on centred features scaled to unit norm; a rank-deficient series
gets the minimum-norm one.

Scoring, metrics, coefficients and importance are built-in column expressions;
the model table is one row per symbol and joins back by key.

``fit_single`` is the one-series path with MLlib (``VectorAssembler`` plus
``LinearRegression`` with default settings: intercept, no penalty).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from pricelab.schemas import FEATURES, KEYS

#: Groups in which the factors of all series are merged and solved.
FIT_GROUPS = 2000


def _make_solver():
    # Built in a factory so that executors receive these functions by value and
    # need only NumPy, not this package, to run the grouped fit.
    def factor(rows: np.ndarray) -> np.ndarray:
        """The triangular factor of rows ``1, features, label``, or of factors set below each other."""
        return np.linalg.qr(rows, mode="r")

    def solve(r: np.ndarray, n: int) -> tuple[int, float, np.ndarray]:
        """``(rank, intercept, coefficients)`` of the least-squares fit of the ``n`` rows that a factor stands for.

        ``rank`` is the rank of the centred features, each scaled to unit norm.
        Constant features get a zero coefficient.
        """
        k = r.shape[1] - 2
        coef = np.zeros(k)
        if n == 0:
            return 0, float("nan"), coef
        means = r[0] / r[0, 0]
        # Below its first row the factor is that of the centred columns.
        x, y = r[1:, 1:-1], r[1:, -1]
        norms, whole = np.sqrt((x * x).sum(axis=0)), np.sqrt((r[:, 1:-1] ** 2).sum(axis=0))
        # Rounding errors are in proportion to a column before it is centred.
        error = max(n, 50) * np.finfo(float).eps
        varying = norms > error * whole
        rank = 0
        if varying.any():
            u, sizes, v = np.linalg.svd(x[:, varying] / norms[varying], full_matrices=False)
            rank = int((sizes > error * (whole[varying] / norms[varying]).max() * sizes[0]).sum())
            coef[varying] = v[:rank].T @ ((u[:, :rank].T @ y) / sizes[:rank]) / norms[varying]
        return rank, float(means[-1] - means[1:-1] @ coef), coef

    return factor, solve


factor, solve = _make_solver()


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[int, float, np.ndarray]:
    """``(rank, intercept, coefficients)`` of the least-squares fit of ``y`` on ``x``."""
    return solve(factor(np.column_stack([np.ones(len(y)), x, y])), len(y))


def series_factors(rows: DataFrame, features: Column, label: str, step: Column, n_features: int = len(FEATURES), keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, step, n, factor)``: the rows of each series and date ``step`` as one factor.

    ``features`` is an array without nulls; rows without a label are left out.
    Rows are brought together by series and the decade of their step, and sorted by
    ``date``, so that other series never change a factor.
    """
    rows = rows.where(F.col(label).isNotNull()).select(*keys, step.alias("step"), "date", F.col(label).cast("double").alias("_y"), features.alias("_x")).where("step IS NOT NULL")
    schema = StructType([*[rows.schema[k] for k in keys], StructField("step", DateType()), StructField("n", LongType()), StructField("factor", ArrayType(DoubleType()))])
    reduce_rows = factor

    # Reading a group costs more than reducing a year of it, so a group holds a decade, as plain arrays.
    def factors(group: pa.Table) -> pa.Table:
        day, steps = (group[c].cast(pa.int32()).to_numpy() for c in ("date", "step"))
        x = pc.list_flatten(group["_x"]).to_numpy().reshape(-1, n_features)
        order = np.lexsort((day, steps))
        design = np.column_stack([np.ones(len(x)), x, group["_y"].to_numpy()])[order]
        step, first, n = np.unique(steps[order], return_index=True, return_counts=True)
        made = [reduce_rows(some).ravel() for some in np.split(design, first[1:])]
        same = {k: group[k].take(np.zeros(len(step), dtype=int)) for k in keys}
        return pa.table({**same, "step": pa.array(step, pa.int32()).cast(pa.date32()), "n": n, "factor": pa.array(made, pa.list_(pa.float64()))})

    return rows.groupBy(*keys, F.floor(F.year("step") / 10)).applyInArrow(factors, schema)


def model_schema(key_fields: list[StructField]) -> StructType:
    return StructType(
        [
            *key_fields,
            StructField("n_train", IntegerType(), True),
            StructField("rank", IntegerType(), True),
            StructField("intercept", DoubleType(), True),
            StructField("coefficients", ArrayType(DoubleType(), True), True),
        ]
    )


def fit_linear(
    train: DataFrame,
    n_features: int = len(FEATURES),
    label: str = "close",
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """The model table ``(keys, n_train, rank, intercept, coefficients)``.

    ``train`` holds the training rows with ``date`` and a ``features`` array; rows with a
    null label are left out.  Series without a training row get no model.
    """
    factors = series_factors(train, F.col("features"), label, F.trunc("date", "year"), n_features, keys)
    merge, solve_factor, width = factor, solve, n_features + 2

    def fit_series(pdf: pd.DataFrame) -> tuple:
        r = merge(np.concatenate([f.reshape(-1, width) for f in pdf.sort_values("step")["factor"]]))
        n = int(pdf["n"].sum())
        rank, intercept, coef = solve_factor(r, n)
        return *[pdf[k].iloc[0] for k in keys], n, rank, intercept, coef.tolist()

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        series = [some for _, some in pdf.groupby(list(keys), dropna=False)] if keys else [pdf]
        return pd.DataFrame([fit_series(some) for some in series], columns=[*keys, "n_train", "rank", "intercept", "coefficients"])

    # Factors are few and small, so a group holds those of many series.
    group = F.pmod(F.hash(*keys), F.lit(FIT_GROUPS)) if keys else F.lit(0)
    return factors.groupBy(group).applyInPandas(fit_group, model_schema([train.schema[k] for k in keys]))


def dot(coefficients: Column, features: Column) -> Column:
    """Sum of element-wise products of two double arrays."""
    products = F.zip_with(coefficients, features, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def predict(
    df: DataFrame, models: DataFrame, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Adds ``prediction = intercept + coefficients . features`` to each row.

    Rows of series without a model are dropped.  The model table is one row
    per series; adaptive execution broadcasts it when its measured size is
    under the broadcast threshold and sort-merges it otherwise.
    """
    on = list(keys) or ["_series"]
    if not keys:
        df = df.withColumn("_series", F.lit(0))
        models = models.withColumn("_series", F.lit(0))
    m = models.select(*on, F.col("intercept").alias("_b0"), F.col("coefficients").alias("_b"))
    joined = df.join(m, on, "inner")
    pred = F.col("_b0") + dot(F.col("_b"), F.col("features"))
    return joined.withColumn("prediction", pred).drop("_b0", "_b", "_series")


def evaluate(
    pred: DataFrame, label: str = "close", keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """``(keys, n_test, rmse, r2)`` over rows with a label.

    ``r2 = 1 - SSE / SST`` (not squared correlation), null when the label is
    constant.
    """
    scored = pred.where(F.col(label).isNotNull())
    err = F.col(label) - F.col("prediction")
    out = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(label).alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    return out.select(
        *keys,
        "n_test",
        F.sqrt("_mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), sst)).alias("r2"),
    )


def coefficients(models: DataFrame, cols: tuple[str, ...] = FEATURES, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """``(keys, term, position, value)``: the intercept at 0, then each feature."""
    terms = F.array(*[F.lit(t) for t in ("intercept", *cols)])
    values = F.concat(F.array(F.col("intercept")), F.col("coefficients"))
    exploded = models.select(*keys, F.posexplode(F.arrays_zip(terms.alias("t"), values.alias("v"))))
    return exploded.select(
        *keys,
        F.col("col.t").alias("term"),
        F.col("pos").cast("int").alias("position"),
        F.col("col.v").alias("value"),
    )


def feature_importance(
    models: DataFrame, cols: tuple[str, ...] = FEATURES, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """``(keys, feature, importance, rank)``: features by absolute raw coefficient.

    Ranked largest first, ties to the earlier feature.  The ranking sorts each
    model's nine entries in place, so it needs no window or shuffle.
    """
    names = F.array(*[F.lit(c) for c in cols])
    entries = F.transform(
        F.col("coefficients"),
        lambda v, i: F.struct(
            (-F.abs(v)).alias("neg"),
            i.alias("position"),
            F.element_at(names, i + 1).alias("feature"),
            F.abs(v).alias("importance"),
        ),
    )
    ranked = models.select(*keys, F.posexplode(F.sort_array(entries)).alias("pos", "e"))
    return ranked.select(
        *keys,
        F.col("e.feature").alias("feature"),
        F.col("e.importance").alias("importance"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def fit_single(
    train: DataFrame, cols: tuple[str, ...] = FEATURES, label: str = "close"
) -> PipelineModel:
    """Fit one series with MLlib; a null feature is an error, as in the assembler."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features_vector")
    lr = LinearRegression(featuresCol="features_vector", labelCol=label)
    return Pipeline(stages=[assembler, lr]).fit(train)

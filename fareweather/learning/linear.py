"""Linear, logistic and Poisson models with a regularised effect for each categorical level.

Models are fitted by backfitting: each column's effects are the group means of the partial
residuals. Effects are stored in DataFrames, so columns may have arbitrarily high cardinality.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from fareweather.functions.numbers import clamp
from fareweather.functions.weather import RAINY, SNOWY
from fareweather.operators.joins import join_lookup
from fareweather.session import materialize

INTERCEPT = "intercept"

# Keeps probabilities away from 0 and 1, where the log odds are infinite.
_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class Family:
    """A GLM family: the link function, its inverse (``mean``) and the variance function.

    ``trips`` returns the number of trips represented by one unit of weight at a given mean.
    """

    link: Callable[[Column], Column]
    mean: Callable[[Column], Column]
    variance: Callable[[Column], Column]
    trips: Callable[[Column], Column] = lambda mean: lit(1.0)


GAUSSIAN = Family(
    link=lambda mean: mean, mean=lambda eta: eta, variance=lambda mean: lit(1.0)
)
BINOMIAL = Family(
    link=lambda mean: log(mean / (1 - mean)),
    mean=lambda eta: 1 / (1 + exp(-clamp(eta, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))),
    variance=lambda mean: mean * (1 - mean),
)
POISSON = Family(
    link=log, mean=exp, variance=lambda mean: mean, trips=lambda mean: mean
)


@dataclass(frozen=True)
class LinearModel:
    """The specification of a generalised linear model.

    Each level of a ``categorical`` column has an effect, shrunk toward zero by a prior equivalent
    to ``prior_trips`` average trips so that rare levels do not overfit. ``fallback`` is predicted
    when there is no training data. ``sweeps`` is the number of backfitting iterations.
    """

    family: Family
    categorical: Sequence[str]
    numeric: Sequence[str]
    prior_trips: float
    fallback: float
    sweeps: int = 2

    def fit(self, train_df: DataFrame, save_path: str | None = None) -> FittedModel:
        """Fit the model to pre-aggregated feature rows with a mean ``label`` and a ``weight``."""
        train_df = materialize(train_df, "training-cells")
        # A pseudo-observation at the fallback keeps the link finite, even if all labels are equal.
        global_mean = try_divide(
            expr("sum(weight * label)") + self.fallback, F.sum("weight") + 1
        )
        global_mean = coalesce(global_mean, lit(self.fallback))
        (intercept,) = train_df.agg(self.family.link(global_mean)).first()
        fitted = FittedModel(
            self, {INTERCEPT: intercept, **dict.fromkeys(self.numeric, 0.0)}
        )
        for _ in range(self.sweeps):
            if self.numeric:
                fitted = self._refit_coefficients(fitted, train_df)
            for name in self.categorical:
                fitted = self._refit_effects(fitted, train_df, name)
        if save_path:
            fitted.terms(train_df.sparkSession).write.parquet(save_path)
        return fitted

    def load(self, spark: SparkSession, path: str) -> FittedModel:
        """Load a model that ``fit`` saved with the same specification."""
        terms_df = spark.read.parquet(path)
        term = col("term")
        coefficients = terms_df.filter(term.isin(INTERCEPT, *self.numeric)).select(
            "term", "effect"
        )
        effects = {name: terms_df.filter(term == name) for name in self.categorical}
        return FittedModel(self, dict(coefficients.collect()), effects)

    def _refit_coefficients(
        self, fitted: FittedModel, train_df: DataFrame
    ) -> FittedModel:
        """Update the intercept and the numeric coefficients with one Newton step."""
        names = [INTERCEPT, *self.numeric]
        features = [lit(1.0), *map(col, self.numeric)]
        weighted_residual = expr("weight * (label - prediction)")
        weight = col("weight") * self.family.variance(col("prediction"))
        sums = fitted.transform(train_df).agg(
            array(*(F.sum(weighted_residual * x) for x in features)),
            array(*(F.sum(weight * x_i * x_j) for x_i in features for x_j in features)),
        )
        gradient, hessian = sums.first()
        if None in gradient:
            return fitted
        beta = np.array([fitted.coefficients[name] for name in names])
        penalty = np.diag([1.0] + [self.prior_trips] * len(self.numeric))
        penalty_gradient = penalty @ np.r_[0, beta[1:]]
        step = np.linalg.solve(
            np.reshape(hessian, penalty.shape) + penalty, gradient - penalty_gradient
        )
        return replace(
            fitted, coefficients=dict(zip(names, (beta + step).tolist(), strict=True))
        )

    def _refit_effects(
        self, fitted: FittedModel, train_df: DataFrame, name: str
    ) -> FittedModel:
        other_effects = {
            column: df for column, df in fitted.effects.items() if column != name
        }
        expected = expr("sum(weight * prediction) / sum(weight)")
        prior_weight = self.prior_trips / self.family.trips(expected)
        observed = (expr("sum(weight * label)") + prior_weight * expected) / (
            F.sum("weight") + prior_weight
        )
        effects = (
            replace(fitted, effects=other_effects)
            .transform(train_df)
            .groupBy(name)
            .agg(
                (self.family.link(observed) - self.family.link(expected)).alias(
                    "effect"
                )
            )
            .selectExpr(
                f"'{name}' AS term",
                f"string({name}) AS level",
                f"xxhash64({name}) AS key",
                "effect",
            )
        )
        return replace(
            fitted, effects=other_effects | {name: materialize(effects, "effects")}
        )


@dataclass(frozen=True)
class FittedModel:
    form: LinearModel
    coefficients: Mapping[str, float]
    effects: Mapping[str, DataFrame] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null is its own level, and unseen levels have no effect."""
        linear_predictor = lit(self.coefficients[INTERCEPT])
        for name in self.form.numeric:
            linear_predictor += self.coefficients[name] * col(name)
        joined = df
        for name, effects in self.effects.items():
            key_column = f"_{name}_key"
            effect_column = f"_{name}_effect"
            lookup = effects.select("key", "effect").toDF(key_column, effect_column)
            joined = join_lookup(
                joined.withColumn(key_column, xxhash64(name)), lookup, key_column
            )
            linear_predictor += coalesce(effect_column, lit(0.0))
        return joined.select(
            *df.columns, self.form.family.mean(linear_predictor).alias("prediction")
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return all model parameters, with one ``effect`` per ``term`` and ``level``."""
        coefficient_table = pa.table(
            {
                "term": list(self.coefficients),
                "effect": list(self.coefficients.values()),
            }
        )
        effects = reduce(DataFrame.unionByName, self.effects.values())
        return effects.unionByName(
            spark.createDataFrame(coefficient_table), allowMissingColumns=True
        )


def cell_weight() -> Column:
    """Return the training weight of a group of similar trips: the square root of its row count.

    Errors within a group are correlated, and heavily duplicated records must not dominate the fit.
    """
    return sqrt(count("*"))


def precipitation() -> Column:
    """Return ``weather_category`` if it is 'Rainy' or 'Snowy', else 'Dry' (including for null)."""
    category = col("weather_category")
    return when(category.isin(RAINY, SNOWY), category).otherwise("Dry")

"""An additive model with one effect per user, movie or other category.

One weight per user and movie is too many for a single coefficient vector, so the weights are
stored as tables. Fitting runs one aggregation per factor, and scoring runs one join per factor.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

from reelspark.functions.numbers import coalesce_zero
from reelspark.operators.joins import skew_safe_join
from reelspark.session import create_literal_df
from reelspark.sources.warehouse import Changes, Warehouse


@dataclass(frozen=True)
class EffectsModel:
    """Predicts an intercept plus an effect for each factor's value. Unseen values contribute zero.

    `factors` maps each column to its shrinkage: the total observation weight at which an effect is
    shrunk by half. A `logistic` model sums effects on the log-odds scale and predicts a probability.
    `prior_mean` is the prediction when there is no training data.
    """

    name: str
    factors: Mapping[str, float]
    prior_mean: float
    logistic: bool = False

    def fit(self, warehouse: Warehouse, examples: DataFrame, label_col: str) -> None:
        """Fit each factor in turn to the residuals of the previous ones, and save the model.

        Each fit is one Newton step on the penalised loss, which is exact for squared error.
        """
        target = col(label_col).cast("double")
        prediction = col("prediction")
        count, mean = examples.agg(F.count(target), avg(target)).first()
        mean = mean if count else self.prior_mean
        smoothed_mean = (mean * count + self.prior_mean) / (count + 1)
        intercept = (
            math.log(smoothed_mean / (1 - smoothed_mean)) if self.logistic else mean
        )
        hessian = prediction * (1 - prediction) if self.logistic else lit(1.0)

        staged, effects = {}, {}
        for factor, shrinkage in self.factors.items():
            step = F.sum(target - prediction) / (F.sum(hessian) + shrinkage)
            non_null_df = examples.where(col(factor).isNotNull())
            fitted = (
                self._predict(non_null_df, intercept, effects)
                .groupBy(factor)
                .agg(step.alias("effect"))
            )
            staged[self._table(factor)] = warehouse.stage(fitted)
            effects[factor] = warehouse.read(staged[self._table(factor)])
        summary = create_literal_df(
            warehouse.spark,
            [(count, mean, intercept)],
            "examples bigint, mean double, base double",
        )
        warehouse.commit(Changes(replace={self.name: summary, **staged}))

    def score(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add the saved model's `prediction` and its mean training label as `baseline`."""
        summary = warehouse.read(self.name).first()
        effects = {
            factor: warehouse.read(self._table(factor)) for factor in self.factors
        }
        predictions = self._predict(df, summary.base, effects)
        return predictions.withColumn("baseline", lit(summary.mean))

    def _predict(
        self, df: DataFrame, intercept: float, effects: Mapping[str, DataFrame]
    ) -> DataFrame:
        joined, raw_score = df, lit(intercept)
        for factor, table in effects.items():
            joined = skew_safe_join(
                joined, table.toDF(factor, f"_{factor}_effect"), factor, "left"
            )
            raw_score += coalesce_zero(f"_{factor}_effect")
        prediction = 1 / (1 + exp(-raw_score)) if self.logistic else raw_score
        return joined.select(*df.columns, prediction.alias("prediction"))

    def _table(self, factor: str) -> str:
        return f"{self.name}_by_{factor}"

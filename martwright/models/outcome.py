"""Logistic regression for binary outcomes, with numeric features and categorical ids of any cardinality.

Ids such as merchants are target-encoded as the smoothed log-odds of their past outcomes. The label
counts are stored as tables, so cardinality is unbounded and the regression has one weight per feature.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.frames import create_literal_df
from martwright.models import MODEL_SCHEMA
from martwright.operators.joins import lookup_join
from martwright.storage.warehouse import StoredTable, Warehouse

# Prior strength: with this many examples, an id's own rate and the overall rate are weighted equally.
_PRIOR_EXAMPLES = 20
_REG_PARAM = 1e-4
_INTERCEPT = "(intercept)"
_WEIGHTS_SCHEMA = "feature string, mean double, scale double, weight double"


class FeatureScaling(NamedTuple):
    """Training mean and standard deviation of a numeric feature. For ids, the mean is the overall positive rate."""

    mean: float = 0.0
    scale: float = 1.0


@dataclass(frozen=True)
class OutcomeModel:
    """A named binary classifier for the 0/1 column ``label``. Feature values may be null or unseen in training."""

    name: str
    label: str
    numbers: Sequence[str]
    ids: Sequence[str]

    def fit(self, examples_df: DataFrame, warehouse: Warehouse) -> None:
        """Train on materialized examples, then publish the weights and label count tables together."""
        spark = examples_df.sparkSession
        examples_df = examples_df.withColumn("label", F.col(self.label).cast("double"))
        count_tasks = (
            partial(self._write_tally, id_col, examples_df, warehouse)
            for id_col in self.ids
        )
        scalings, *count_tables = run_concurrently(
            spark, partial(self._scalings, examples_df), *count_tasks
        )
        features_df = self._with_features(
            examples_df, scalings, map(warehouse.read, count_tables), leave_own_out=True
        )

        # Add one all-zero example per class so that empty or single-class training data can still be fitted.
        zeros = [0.0] * len(scalings)
        neutral_df = create_literal_df(
            spark, [(zeros, 0.0), (zeros, 1.0)], "features array<double>, label double"
        )
        train_df = (
            features_df.select(neutral_df.columns)
            .union(neutral_df)
            .withColumn("features", array_to_vector("features"))
        )
        model = LogisticRegression(
            regParam=_REG_PARAM, standardization=False, tol=1e-4
        ).fit(train_df)

        weights = [
            (name, *scalings[name], weight)
            for name, weight in zip(scalings, model.coefficients.toArray())
        ]
        weights.append((_INTERCEPT, *FeatureScaling(), model.intercept))
        warehouse.publish(
            warehouse.write(
                self._weights_table, create_literal_df(spark, weights, _WEIGHTS_SCHEMA)
            ),
            *count_tables,
        )

    def score(self, df: DataFrame, warehouse: Warehouse, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``, using the model stored in the warehouse."""
        params = {
            row.feature: row for row in warehouse.read(self._weights_table).collect()
        }
        scalings = {
            feature: FeatureScaling(row.mean, row.scale)
            for feature, row in params.items()
        }
        count_dfs = (warehouse.read(self._tally_table(id_col)) for id_col in self.ids)
        terms = (
            F.col("features")[i] * params[feature].weight
            for i, feature in enumerate([*self.numbers, *self.ids])
        )
        log_odds = sum(terms, F.lit(params[_INTERCEPT].weight))
        features_df = self._with_features(df, scalings, count_dfs, leave_own_out=False)
        return features_df.select(
            *df.columns, (1 / (1 + F.exp(-log_odds))).alias(output_col)
        )

    @property
    def _weights_table(self) -> str:
        return f"{MODEL_SCHEMA}.{self.name}_weights"

    def _tally_table(self, id_col: str) -> str:
        return f"{MODEL_SCHEMA}.{self.name}_by_{id_col}"

    def _write_tally(
        self, id_col: str, examples_df: DataFrame, warehouse: Warehouse
    ) -> StoredTable:
        counts_df = examples_df.groupBy(id_col).agg(
            F.expr("count(*) as seen"), F.expr("sum(label) as hits")
        )
        return warehouse.write(self._tally_table(id_col), counts_df)

    def _scalings(self, examples_df: DataFrame) -> dict[str, FeatureScaling]:
        moment_exprs = (
            f"array(coalesce(avg({c}), 0), coalesce(nullif(stddev_pop({c}), 0), 1))"
            for c in self.numbers
        )
        base_rate, *moments = examples_df.selectExpr(
            "(coalesce(sum(label), 0) + 1) / (count(*) + 2)", *moment_exprs
        ).first()
        return dict(
            zip(self.numbers, map(FeatureScaling._make, moments))
        ) | dict.fromkeys(self.ids, FeatureScaling(base_rate))

    def _with_features(
        self,
        df: DataFrame,
        scalings: Mapping[str, FeatureScaling],
        count_dfs: Iterable[DataFrame],
        *,
        leave_own_out: bool,
    ) -> DataFrame:
        """Add ``features``. Training uses leave-one-out encoding, which excludes a row's own label from the counts."""
        features = [
            F.zeroifnull((F.col(name) - scalings[name].mean) / scalings[name].scale)
            for name in self.numbers
        ]
        features_df = df
        for id_col, counts_df in zip(self.ids, count_dfs, strict=True):
            lookup_df = counts_df.selectExpr(
                id_col, f"struct(seen, hits) as {id_col}_tally"
            )
            features_df = lookup_join(features_df, lookup_df, [id_col], keys_like=df)
            total = F.col(f"{id_col}_tally.seen")
            positives = F.col(f"{id_col}_tally.hits")
            if leave_own_out:
                total = total - 1
                positives = positives - F.col("label")
            features.append(_log_odds_ratio(total, positives, scalings[id_col].mean))
        return features_df.withColumn("features", F.array(features))


def _log_odds_ratio(total: Column, positives: Column, base_rate: float) -> Column:
    """Return the log ratio of an id's smoothed odds to the overall odds, or 0 for an unseen id."""
    odds = (positives + _PRIOR_EXAMPLES * base_rate) / (
        total - positives + _PRIOR_EXAMPLES * (1 - base_rate)
    )
    return F.zeroifnull(F.log(odds) - math.log(base_rate / (1 - base_rate)))

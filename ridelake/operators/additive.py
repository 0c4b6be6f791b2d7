"""Additive models over categorical features, fitted with one aggregation per term.

Each term fits one effect per category value to the residuals of the previous terms. Effects are shrunk
towards 0, so values with little data stay close to the baseline and unseen values fall back to it.
Effects are stored as tables to support categories of any cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import join_dimension
from ridelake.workspace import store


@dataclass(frozen=True)
class LinkFunction:
    """SQL templates for a link function, which maps a mean to the additive scale, and its inverse."""

    to_score: str
    to_mean: str


IDENTITY = LinkFunction("{0}", "{0}")
LOG_ODDS = LinkFunction("ln({0} / (1 - {0}))", "1 / (1 + exp(-{0}))")


@dataclass(frozen=True)
class AdditiveModel:
    """An additive model with one table per term, holding the category column and each value's ``effect``."""

    link: LinkFunction
    effects: tuple[DataFrame, ...] = ()

    def predict(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add a ``prediction`` column. ``df`` must have the category columns and a baseline mean in ``guess``."""
        scored_df = df.withColumn("_score", F.expr(self.link.to_score.format("guess")))
        for effects_df in self.effects:
            joined_df = join_dimension(
                scored_df, effects_df, effects_df.columns[:1], salt_by
            )
            scored_df = joined_df.withColumn(
                "_score", F.expr("_score + coalesce(effect, 0)")
            ).drop("effect")
        return scored_df.withColumn(
            "prediction", F.expr(self.link.to_mean.format("_score"))
        ).drop("_score")


def fit_additive(
    examples: DataFrame, priors: Mapping[str, float], link: LinkFunction = IDENTITY
) -> AdditiveModel:
    """Fit one term per category column in ``priors``, in order. Null category values get no effect.

    ``examples`` must be materialized and have a mean ``label``, its ``weight`` and a baseline estimate ``guess``.
    A term's prior sets the shrinkage: it is the total weight at which a value gets half of its observed effect.
    """
    model = AdditiveModel(link)
    for category, prior in priors.items():
        effects_df = (
            model.predict(
                examples.filter(F.col(category).isNotNull()), salt_by=list(priors)
            )
            .groupBy(category)
            .agg(
                F.expr("sum(weight * prediction) / sum(weight) AS expected"),
                F.expr(
                    f"(sum(weight * label) + {prior} * expected) / (sum(weight) + {prior}) AS shrunk"
                ),
            )
            .selectExpr(
                category,
                f"{link.to_score.format('shrunk')} - {link.to_score.format('expected')} AS effect",
            )
        )
        model = AdditiveModel(link, (*model.effects, store(effects_df, "effects")))
    return model

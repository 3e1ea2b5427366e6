"""Scoring with a linear model that is stored as a table of named features."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    from_json,
    lit,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from rare_events.frames import quoted
from rare_events.functions.levels import feature_name, format_level
from rare_events.operators.columns import VariableRoles
from rare_events.operators.explain import active_coefficients
from rare_events.operators.ordering import top_k_per_group
from rare_events.operators.preprocess import unpivot_variables
from rare_events.workspace import materialize


class LinearModel:
    """An intercept and a table of `slot`, `feature`, `coefficient`, `center` and `spread`.

    A feature is named after its numeric variable or as `<variable>_<level>`. Missing numeric
    values, features without valid scaling and unseen levels all contribute 0. If a feature name
    is duplicated, every occurrence contributes.

    With at most `inline_limit` active features, the model is inlined as one column expression.
    Larger models are joined to the input instead of being collected to the driver.
    """

    def __init__(
        self, intercept: float, features: DataFrame, inline_limit: int = 1_000
    ):
        coefficients_df = features.select(
            "slot", "feature", "coefficient", "center", "spread"
        )
        self.intercept = intercept
        self.features = materialize(active_coefficients(coefficients_df))
        feature_rows = self.features.take(inline_limit + 1)
        self._inline = (
            sorted(feature_rows) if len(feature_rows) <= inline_limit else None
        )

    def with_log_odds(self, df: DataFrame, roles: VariableRoles, key: str) -> DataFrame:
        """Add a `log_odds` column. The `key` column must be unique and non-null."""
        if self._inline is not None:
            terms = (
                self._term(df, name, name in roles.numeric) for name in roles.variables
            )
            # Chained additions would be compiled into a generated method too large to optimise.
            log_odds = aggregate(
                array(
                    lit(self.intercept), *(term for term in terms if term is not None)
                ),
                lit(0.0),
                lambda acc, term: acc + zeroifnull(term),
            )
            return df.withColumn("log_odds", log_odds)
        sums_df = self.contributions(df, roles, [key]).groupBy(key).sum("contribution")
        joined_df = df.join(sums_df.toDF(key, "log_odds"), key, "left")
        return joined_df.withColumn("log_odds", zeroifnull("log_odds") + self.intercept)

    def contributions(
        self, df: DataFrame, roles: VariableRoles, id_cols: Sequence[str]
    ) -> DataFrame:
        """Return each row's log-odds terms as `slot`, `feature` and `contribution`."""
        scaled = try_divide(col("value") - col("center"), "spread")
        value = when(col("level").isNull(), zeroifnull(scaled)).otherwise(1.0)
        return (
            unpivot_variables(df, roles, id_cols)
            .withColumn("feature", feature_name("variable", "level"))
            .join(self.features, "feature")
            .select(
                *id_cols,
                "slot",
                "feature",
                (col("coefficient") * value).alias("contribution"),
            )
        )

    def top_reasons(
        self, df: DataFrame, roles: VariableRoles, key: str, k: int
    ) -> DataFrame:
        """Rank the top `k` positive contributions for each row with positive log-odds."""
        flagged_df = self.with_log_odds(df, roles, key).filter(col("log_odds") > 0)
        positive_df = self.contributions(flagged_df, roles, [key]).filter(
            col("contribution") > 0
        )
        reasons_df = top_k_per_group(
            positive_df, [key], [desc("contribution"), "slot"], "reason_rank", k
        )
        return reasons_df.select(key, "reason_rank", "feature", "contribution")

    def _term(self, df: DataFrame, variable: str, is_numeric: bool) -> Column | None:
        """Return a variable's log-odds contribution, or None if it has no active feature."""
        value = col(quoted(variable))
        if is_numeric:
            terms = [
                (row.coefficient / row.spread, row.center)
                for row in self._inline
                if row.feature == variable and row.spread and row.center is not None
            ]
            if not terms:
                return None
            # Combine features with the same name into a single linear term.
            origin = terms[0][1]
            offset = sum(slope * (origin - center) for slope, center in terms)
            return (value - origin) * sum(slope for slope, _ in terms) + offset

        coef_by_level = Counter()
        for row in self._inline:
            if row.feature.startswith(f"{variable}_"):
                coef_by_level[
                    row.feature.removeprefix(f"{variable}_")
                ] += row.coefficient
        if not coef_by_level:
            return None
        coefficients = from_json(lit(json.dumps(coef_by_level)), "map<string, double>")
        level = format_level(value, df.schema[variable].dataType)
        return try_element_at(coefficients, level)

"""Preprocessing state of a fitted model: means, standard deviations and one-hot levels."""

from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, IntegralType

from rare_events.frames import quoted
from rare_events.functions.levels import MISSING_LEVEL
from rare_events.operators.columns import VariableRoles

FEATURE_SCHEMA = "slot int, feature string, variable string, level string, center double, spread double"


class Feature(NamedTuple):
    """An encoded column. `level` is None for a numeric variable."""

    name: str
    variable: str
    level: str | None


@dataclass(frozen=True)
class Encoding:
    """Feature layout: numeric variables with their (mean, std), then categoricals with their levels.

    Encoded data consists of two arrays of shape (variables, rows): `numbers` holds the numeric
    values and `slots` holds the active one-hot indices. Unseen levels map to slot `width`.
    """

    scales: dict[str, tuple[float, float]]
    levels: dict[str, list[str]]

    @property
    def variables(self) -> list[str]:
        return [*self.scales, *self.levels]

    @property
    def width(self) -> int:
        return len(self.scales) + sum(map(len, self.levels.values()))

    def features(self) -> list[Feature]:
        """Return the encoded columns in slot order."""
        return [Feature(name, name, None) for name in self.scales] + [
            Feature(f"{name}_{level}", name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]

    def lines(self) -> list[tuple]:
        """Serialize the encoding as `FEATURE_SCHEMA` rows."""
        return [
            (slot, *feature, *self.scales.get(feature.variable, (None, None)))
            for slot, feature in enumerate(self.features())
        ]

    @classmethod
    def from_lines(cls, rows: list[dict]) -> "Encoding":
        """Build an encoding from `FEATURE_SCHEMA` rows sorted by slot."""
        scales, levels = {}, {}
        for row in rows:
            if row["level"] is None:
                scales[row["variable"]] = row["center"], row["spread"]
            else:
                levels.setdefault(row["variable"], []).append(row["level"])
        return cls(scales, levels)

    def read(self, inputs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a `variables_struct` to unscaled `numbers` (NaN if missing) and `slots`."""
        numbers = np.empty((len(self.scales), len(inputs)))
        for i, name in enumerate(self.scales):
            numbers[i] = inputs.field(name).to_numpy(zero_copy_only=False)
        numbers[np.isinf(numbers)] = np.nan
        slots = np.empty((len(self.levels), len(inputs)), np.intp)
        offset = len(self.scales)
        for i, (name, levels) in enumerate(self.levels.items()):
            level_indices = _lookup_level_indices(inputs.field(name), levels)
            slots[i] = np.where(level_indices < 0, self.width, offset + level_indices)
            offset += len(levels)
        return numbers, slots

    def filled(self, numbers: np.ndarray) -> np.ndarray:
        """Impute missing values with the training mean."""
        return np.where(np.isnan(numbers), self._scale_column(0), numbers)

    def standardized(self, numbers: np.ndarray) -> np.ndarray:
        """Impute missing values and convert to z-scores. Constant variables are only centred."""
        std = self._scale_column(1)
        return (self.filled(numbers) - self._scale_column(0)) / np.where(
            std > 0, std, 1
        )

    def _scale_column(self, index: int) -> np.ndarray:
        return np.array([scale[index] for scale in self.scales.values()]).reshape(-1, 1)


def variables_struct(df: DataFrame, roles: VariableRoles) -> Column:
    """Combine the variables into a struct of integers, doubles and strings for `Encoding.read`."""
    types = {field.name: field.dataType for field in df.schema}

    def field_expr(name: str) -> str:
        if isinstance(types[name], (IntegralType, DoubleType)):
            return quoted(name)
        sql_type = "DOUBLE" if name in roles.numeric else "STRING"
        return f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"

    return expr(f"struct({', '.join(map(field_expr, roles.variables))})")


def _lookup_level_indices(values: pa.Array, levels: list[str]) -> np.ndarray:
    """Return each value's index in `levels`, or -1. Only distinct values are looked up."""
    lookup = {level: index for index, level in enumerate(levels)}
    missing_index = lookup.get(MISSING_LEVEL, -1)
    if pa.types.is_floating(values.type):
        # Python formats some doubles differently from their level strings.
        lookup["nan"] = missing_index
        for index, level in enumerate(levels):
            with suppress(ValueError):
                lookup[str(float(level))] = index
    encoded = values.dictionary_encode(null_encoding="encode")
    distinct = encoded.dictionary.to_pylist()
    indices = [
        missing_index if value is None else lookup.get(str(value), -1)
        for value in distinct
    ]
    return np.array(indices, np.intp).take(encoded.indices.to_numpy())

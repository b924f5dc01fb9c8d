"""Single-machine versions of the splits, fits and metrics, to check the distributed ones against."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from hourcast.schemas import CORE_FEATURES, LABELS


def read_labelled_rows(folder: str, labels: Sequence[str] = LABELS) -> pd.DataFrame:
    """The labelled training rows, ordered by city, time and then all other columns."""
    rows = pd.read_parquet(f"{folder}/training_rows.parquet").dropna(
        subset=list(labels)
    )
    return rows.sort_values(["city", *rows.columns.drop("city")], ignore_index=True)


def cut(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    size = len(rows) * 4 // 5
    return rows.head(size), rows.tail(len(rows) - size)


class LeastSquaresModel:
    """Minimum-norm least squares with a free intercept and, if asked, an indicator column per city."""

    def __init__(
        self,
        rows: pd.DataFrame,
        features=CORE_FEATURES,
        labels=LABELS,
        by_city: bool = False,
    ):
        self.features = list(features)
        self.labels = list(labels)
        self.cities = sorted(set(rows.city)) if by_city else []
        design = self._design(rows)
        observed = rows[self.labels].to_numpy()
        self.weights = np.linalg.lstsq(
            design - design.mean(0), observed - observed.mean(0), rcond=1e-11
        )[0]
        self.intercept = observed.mean(0) - design.mean(0) @ self.weights

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                rows[self.features].to_numpy(float),
                *(rows.city == city for city in self.cities),
            ]
        )

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        return self._design(rows) @ self.weights + self.intercept

    def errors(self, rows: pd.DataFrame) -> np.ndarray:
        return self.predict(rows) - rows[self.labels].to_numpy()


def rmse(errors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.mean(np.square(errors), axis=0))


def r2(errors: np.ndarray, rows: pd.DataFrame) -> list[float | None]:
    if len(rows) < 2:
        return [None] * len(LABELS)
    return [
        (
            float(error == 0)
            if rows[label].nunique() == 1
            else 1 - error**2 / rows[label].var(ddof=0)
        )
        for label, error in zip(LABELS, rmse(errors))
    ]

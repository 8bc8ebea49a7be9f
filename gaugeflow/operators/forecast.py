"""Forecasts of levels that rise and fall in a regular cycle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow._shipping import ship_package

HOUR_MS = 3_600_000


def _waves(hours: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """One design matrix per frequency: a constant, a sine and a cosine."""
    angle = 2 * np.pi * frequencies[:, None] * hours
    return np.stack([np.ones_like(angle), np.sin(angle), np.cos(angle)], axis=2)


def _fit(hours: np.ndarray, level: np.ndarray, weight: np.ndarray, frequencies: np.ndarray
         ) -> tuple[float, np.ndarray]:
    """The frequency whose wave comes closest to the levels, and the wave's three factors.

    A small penalty on the wave keeps it flat where only few readings speak for it.
    """
    design = _waves(hours, frequencies)
    weighted = design * weight[:, None]
    factors = np.linalg.solve(np.swapaxes(weighted, 1, 2) @ design + np.diag([1e-9, 1.0, 1.0]),
                              (np.swapaxes(weighted, 1, 2) @ level)[:, :, None])
    miss = weight * (level - (design @ factors)[:, :, 0]) ** 2
    best = int(np.argmin(miss.sum(axis=1) + (factors[:, 1:, 0] ** 2).sum(axis=1)))
    return float(frequencies[best]), factors[best, :, 0]


def forecast_wave(hours: np.ndarray, level: np.ndarray, weight: np.ndarray, ahead: np.ndarray,
                  fastest: float = 2.0) -> np.ndarray:
    """Levels at the hours ``ahead``, from mean levels at past ``hours`` with the number of readings in each.

    ``fastest`` is the highest frequency tried, in cycles an hour; the slowest cycle is as long as the history.
    """
    span = hours.max() - hours.min()
    mean = np.average(level, weights=weight)
    if len(hours) < 6 or span < 1 / fastest:
        return np.full(len(ahead), mean)
    step = 1 / (4 * span)
    frequency, _ = _fit(hours, level - mean, weight, np.arange(4, max(5, fastest / step)) * step)
    frequency, factors = _fit(hours, level - mean, weight, frequency + np.linspace(-step, step, 21))
    return mean + (_waves(ahead, np.array([frequency])) @ factors)[0]


def forecast_levels(known: DataFrame, now_ms: int, slots: int = 6, slot_ms: int = 600_000,
                    history_ms: int = 48 * HOUR_MS, cell_ms: int = 120_000) -> DataFrame:
    """The expected mean level of each sensor in the ``slots`` slots from ``now_ms`` on.

    ``known`` has ``id``, ``ts`` and ``vc`` of the readings known by then. They are reduced to mean levels of
    ``cell_ms`` on the side of the scan, and each sensor's means of the last ``history_ms`` are fitted
    with a wave of its own cycle length. A sensor with too short a history is expected at its mean, one without
    readings in that time at the mean of all before. Forecasts stay within the levels seen.
    """
    ship_package()
    oldest = (now_ms - history_ms) // cell_ms
    cells = known.groupBy("id", F.greatest(F.floor(F.col("ts") / cell_ms), F.lit(oldest - 1)).alias("cell")).agg(
        F.avg((F.col("ts") - now_ms) / HOUR_MS).alias("hours"), F.avg("vc").alias("level"),
        F.count("*").alias("readings"), F.min("vc").alias("low"), F.max("vc").alias("high"))
    start_ms = now_ms + slot_ms * np.arange(slots)
    middle = (start_ms - now_ms + slot_ms / 2) / HOUR_MS

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell")
        recent = rows[rows["cell"] >= oldest] if rows["cell"].iloc[-1] >= oldest else rows
        with np.errstate(all="ignore"):
            level = forecast_wave(*(recent[c].to_numpy(float) for c in ("hours", "level", "readings")), middle)
        level = np.where(np.isfinite(level), level, rows["low"].iloc[-1])
        return pd.DataFrame({"id": rows["id"].iloc[0], "slot_start": start_ms.astype("datetime64[ms]"),
                             "vc_forecast": np.clip(level, rows["low"].min(), rows["high"].max())})

    return cells.groupBy("id").applyInPandas(forecast, "id string, slot_start timestamp, vc_forecast double")

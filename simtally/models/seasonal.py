"""Forecasting and changepoint detection on daily counts. Spark runs it per series; see ``volumes``.

The model is a Poisson regression on trend, yearly seasonality and weekday. A ridge penalty shrinks
sparse series towards their mean.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_DAYS_PER_YEAR = 365.25
_HALF_LIFE_DAYS = 270
# The minimum weight of a recorded day, and the distance from the present at which trend is clipped.
_LEAST_WEIGHT, _TREND_YEARS = 1e-12, 10
# A market-wide gap longer than this is treated as missing data rather than an outage.
_MAX_OUTAGE_DAYS = 28
# A period's leading and trailing days below this fraction of the median volume are spurious dates.
_STRAY_SHARE = 0.05
# A count more than this many standard deviations from its expected value is an outlier.
_OUTLIER_LIMIT = 2.5
# Overdispersion: relative daily variation on top of Poisson noise, regardless of volume.
_DAILY_NOISE = 0.05
# Levels are barely penalized. Trend, seasonal and weekday effects are expected to be about 25%.
_LEVEL_PENALTY, _SHAPE_PENALTY = 1e-3, 15.0
# The score and spacing thresholds for adding a step to the model are looser than for reporting it.
_MIN_STEP_SCORE = 3.5
_STEP_SPACING = 14
# A reported shift must persist for twelve weeks and be significant at five standard deviations.
_SHIFT_DAYS = 84
_MIN_SHIFT_SCORE = 5.0


class LevelShift(NamedTuple):
    """A level shift: the index of its first day, and daily activations before and after."""

    day: int
    level_before: float
    level_after: float
    score: float

    @property
    def jump(self) -> float:
        """The log ratio of the new level to the previous level."""
        return np.log(self.level_after / self.level_before)


class DailySeries(NamedTuple):
    """A sparse time series: ascending Unix epoch days that have activations, and their counts."""

    days: np.ndarray
    counts: np.ndarray

    def between(self, first: int, last: int) -> np.ndarray:
        """Return daily counts from ``first`` to ``last`` inclusive, filling gaps with 0."""
        in_range = (self.days >= first) & (self.days <= last)
        return np.bincount(
            self.days[in_range] - first, self.counts[in_range], last - first + 1
        )

    def without_stray_ends(self, first: int, last: int) -> tuple[int, int]:
        """Return the period's bounds after trimming leading and trailing low-volume days."""
        totals = self.between(first, last)
        active_indices = np.flatnonzero(
            totals >= _STRAY_SHARE * np.median(totals[totals > 0])
        )
        return first + active_indices[0], first + active_indices[-1]

    def forecast(self, market: DailySeries, cutoff: int, horizon: int) -> np.ndarray:
        """Forecast counts after ``cutoff``, training on the market's recorded days up to then."""
        periods = find_recorded_periods(
            np.append(market.days[market.days < cutoff], cutoff)
        )
        days = np.concatenate([np.arange(first, last + 1) for first, last in periods])
        history = np.concatenate([self.between(*period) for period in periods])
        return forecast(history, horizon, days - cutoff - 1)


def find_recorded_periods(active_days: np.ndarray) -> list[tuple[int, int]]:
    """Split a market's active days at long gaps and return each period's first and last day."""
    days = np.unique(active_days)
    periods = np.split(days, np.flatnonzero(np.diff(days) > _MAX_OUTAGE_DAYS) + 1)
    return [(period[0], period[-1]) for period in periods]


def _build_design_matrix(days: np.ndarray, *steps: int) -> np.ndarray:
    """Build the feature columns: intercept, one indicator per step, trend, seasonality, weekdays."""
    years = days / _DAYS_PER_YEAR
    trend = np.clip(years, -_TREND_YEARS, _TREND_YEARS)
    levels = [np.ones_like(years), *(days >= days[step] for step in steps)]
    # Scale down the semiannual harmonic so that it is regularized more strongly.
    seasonality = [
        fn(2 * np.pi * k * years) / k**2 for k in (1, 2) for fn in (np.sin, np.cos)
    ]
    return np.column_stack([*levels, trend, *seasonality, np.eye(7)[days % 7]])


def _fit(features: np.ndarray, counts: np.ndarray, weights: np.ndarray, steps: int = 0):
    """Fit the model by Newton's method and return the coefficients and their precision matrix."""
    is_level = np.arange(features.shape[1]) <= steps
    penalty = np.diag(np.where(is_level, _LEVEL_PENALTY, _SHAPE_PENALTY))
    coefs = np.zeros(features.shape[1])
    mean = np.average(counts, weights=weights)
    coefs[0] = np.log(mean)
    penalty *= 1 + mean * _DAILY_NOISE**2
    for _ in range(25):
        expected = np.exp(features @ coefs)
        precision = (features.T * (weights * expected)) @ features + penalty
        gradient = features.T @ (weights * (counts - expected)) - penalty @ coefs
        update = np.linalg.solve(precision, gradient)
        max_update = np.abs(update).max()
        coefs += update / max(1, max_update)
        if max_update < 0.01:
            break
    return coefs, precision


def _outlier_tolerance(expected: np.ndarray) -> np.ndarray:
    """Return the deviation from ``expected`` beyond which a count is an outlier."""
    return _OUTLIER_LIMIT * np.sqrt(1 + expected + (_DAILY_NOISE * expected) ** 2)


def _post_launch_mask(counts: np.ndarray, day_offsets: np.ndarray) -> np.ndarray:
    """Return a training mask that excludes pre-launch zeros, which do not predict later volume."""
    mask = np.cumsum(counts) > 0
    for period in np.split(
        np.arange(len(day_offsets)), np.flatnonzero(np.diff(day_offsets) > 1) + 1
    ):
        if (period_counts := counts[period]).any():
            # In a sparse series the leading zeros are informative, so keep more of them.
            launch = np.flatnonzero(period_counts)[0] - int(
                _DAYS_PER_YEAR / period_counts.sum()
            )
            mask[period] = np.arange(len(period_counts)) >= launch
    return mask


def forecast(
    history: np.ndarray, horizon: int, day_offsets: np.ndarray | None = None
) -> np.ndarray:
    """Forecast the counts for the ``horizon`` days after ``history``.

    If the history has gaps, ``day_offsets`` gives each day's offset, ending at -1. All activations
    are used, weighted by recency. Promotions, batch activations and outages are downweighted.
    """
    if horizon == 0 or not history.any():
        return np.zeros(horizon)
    day_offsets = np.arange(-len(history), 0) if day_offsets is None else day_offsets
    mask = _post_launch_mask(history, day_offsets)
    counts = history[mask]
    features = _build_design_matrix(day_offsets[mask])
    weights = np.maximum(0.5 ** (-day_offsets[mask] / _HALF_LIFE_DAYS), _LEAST_WEIGHT)
    expected = np.exp(features @ _fit(features, counts, weights)[0])
    robust_weights = weights / np.maximum(
        1, np.abs(counts - expected) / _outlier_tolerance(expected)
    )
    return np.exp(
        _build_design_matrix(np.arange(horizon))
        @ _fit(features, counts, robust_weights)[0]
    )


def _clip_outliers(counts: np.ndarray) -> np.ndarray:
    """Clip counts around a centred nine-week rolling median per weekday, preserving level shifts."""
    windows = sliding_window_view(np.pad(counts, 28, constant_values=np.nan), 57)[
        :, ::7
    ]
    median = np.nanmedian(windows, axis=1)
    # Bulk sales make every day noisy, so widen the tolerance to clip at most 10% of days.
    tolerance = _outlier_tolerance(median)
    tolerance *= max(1.0, np.quantile(np.abs(counts - median) / tolerance, 0.9))
    return np.clip(counts, median - tolerance, median + tolerance)


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1], axis=0)[::-1]


def _find_best_step(
    counts: np.ndarray, steps: list[int], candidate_mask: np.ndarray
) -> LevelShift:
    """Find the level shift that most improves the fit of a model that already includes ``steps``."""
    days = np.arange(len(counts)) - len(counts) // 2
    weights = np.ones(len(counts))
    features = _build_design_matrix(days, *steps)
    coefs, precision = _fit(features, counts, weights, len(steps))
    baseline = np.exp(features @ coefs)

    # A score test ranks all candidate days from a single fit.
    cross_info = _reverse_cumsum(features * baseline[:, None])
    variance = cross_info[:, 0] - (
        cross_info * np.linalg.solve(precision, cross_info.T).T
    ).sum(axis=1)
    scores = _reverse_cumsum(counts - baseline) ** 2 / np.maximum(variance, 1e-9)
    # Alternate between fitting the step and moving it to the most likely day given that fit.
    for _ in range(3):
        day = int(np.where(candidate_mask, scores, -np.inf).argmax())
        features = _build_design_matrix(days, day, *steps)
        coefs, _ = _fit(features, counts, weights, len(steps) + 1)
        fitted = np.exp(features @ coefs)
        log_ratio = coefs[1]
        old_level = fitted * np.exp(-log_ratio * features[:, 1])
        scores = _reverse_cumsum(counts * log_ratio - old_level * np.expm1(log_ratio))

    weeks = np.arange(len(counts)) // 7
    weekly_residuals = np.bincount(weeks, counts - fitted)
    dispersion = max(1.0, (weekly_residuals**2).sum() / fitted.sum())
    deviance_drop = 2 * (counts * np.log(fitted / baseline) - fitted + baseline).sum()
    before = old_level[day : day + 7].mean()
    return LevelShift(
        day,
        before,
        before * np.exp(log_ratio),
        np.sqrt(max(deviance_drop, 0) / dispersion),
    )


def _days_near(steps: list[int], length: int) -> np.ndarray:
    return (np.abs(np.arange(length)[:, None] - steps) < _STEP_SPACING).any(axis=1)


def _is_persistent_shift(
    shift: LevelShift, counts: np.ndarray, baseline: np.ndarray, min_ratio: float
) -> bool:
    """Check that a margin separates all three months after the shift from all three before it."""
    window = slice(shift.day - _SHIFT_DAYS, shift.day + _SHIFT_DAYS)
    if window.start < 0 or window.stop > len(counts):
        return False
    observed, expected = (
        series[window].reshape(2, 3, -1).sum(axis=2) for series in (counts, baseline)
    )
    before, after = observed / expected
    lower, higher = (before, after) if shift.jump > 0 else (after, before)
    return higher.min() > lower.max() * np.sqrt(min_ratio)


def _is_seasonal_shift(shift: LevelShift, steps: list[LevelShift]) -> bool:
    """Check whether a similar step occurs a year earlier or later, indicating abrupt seasonality."""
    year_apart_steps = (
        step for step in steps if abs(abs(step.day - shift.day) - _DAYS_PER_YEAR) < 21
    )
    return any(step.jump / shift.jump > 0.5 for step in year_apart_steps)


def detect_level_shifts(counts: np.ndarray, min_ratio: float) -> list[LevelShift]:
    """The days on which the level changed by ``min_ratio`` or more, beyond trend and season.

    Steps are added while they improve the fit. Each is then measured again beside all the others,
    and reported if it is large, certain and lasting.
    """
    length = len(counts)
    if length < 2 * _SHIFT_DAYS or counts.sum() < _MIN_SHIFT_SCORE**2:
        return []
    counts, steps = _clip_outliers(counts), []
    while (candidate_mask := ~_days_near([0, length, *steps], length)).any():
        step = _find_best_step(counts, steps, candidate_mask)
        if step.score < _MIN_STEP_SCORE:
            break
        steps.append(step.day)

    refitted_shifts = []
    for day in sorted(steps):
        other_steps = [other for other in steps if other != day]
        nearby_mask = _days_near([day], length) & ~_days_near(other_steps, length)
        refitted_shifts.append(_find_best_step(counts, other_steps, nearby_mask))

    features = _build_design_matrix(np.arange(length) - length // 2, *steps)
    num_levels = len(steps) + 1
    coefs, _ = _fit(features, counts, np.ones(length), len(steps))
    baseline = np.exp(features[:, num_levels:] @ coefs[num_levels:])
    return [
        shift
        for shift in refitted_shifts
        if shift.score >= _MIN_SHIFT_SCORE
        and abs(shift.jump) >= np.log(min_ratio)
        and _is_persistent_shift(shift, counts, baseline, min_ratio)
        and not _is_seasonal_shift(shift, refitted_shifts)
    ]

"""Monthly series as array columns, and the NumPy routines that compare them inside tasks.

In a DataFrame a series is an array of ``(slot, value)``, no longer than the audit window. In a task
it is a matrix row, with NaN for a missing month.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import window_month_index
from meterproof.functions.stats import MIN_MONTHS
from meterproof.settings import DateWindow

SERIES_TYPE = "array<struct<slot:int,value:double>>"
ROUNDING_NOISE = 1e-13
CANCELLATION_LIMIT = 1e-4


def collect_series(value_col: str, window: DateWindow) -> Column:
    """Collect non-null values into a series. Expects at most one row per ``month`` in a group."""
    slot = window_month_index("month", window)
    value = F.col(value_col).cast("double")
    point = F.struct(slot.alias("slot"), value.alias("value"))
    return F.collect_list(
        F.when(value.isNotNull() & slot.between(0, window.n_months - 1), point)
    )


def sum_series(members: DataFrame, key: str) -> DataFrame:
    """Aggregate ``series`` by key into a monthly ``total`` series and an ``n_meters`` series."""
    return (
        members.select(key, F.inline("series"))
        .groupBy(key, "slot")
        .agg(F.expr("sum(value) AS total"), F.expr("double(count(*)) AS n_meters"))
        .groupBy(key)
        .agg(
            F.expr("collect_list(struct(slot, total AS value)) AS total"),
            F.expr("collect_list(struct(slot, n_meters AS value)) AS n_meters"),
        )
    )


def to_matrix(series: pa.Array | pa.ChunkedArray, n_months: int) -> np.ndarray:
    """Convert Arrow series to a matrix with one row each. A null series becomes a row of NaN."""
    lengths = pc.list_value_length(series).fill_null(0).to_numpy()
    matrix = np.full((len(series), n_months), np.nan)
    if lengths.any():
        slots, values = (
            field.to_numpy() for field in pc.list_flatten(series).flatten()
        )
        matrix[np.repeat(np.arange(len(series)), lengths), slots] = values
    return matrix


def _shift_by_first_value(values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Subtract each row's first valid value and zero invalid entries.

    A constant row becomes exactly 0.
    """
    values = np.broadcast_to(values, is_valid.shape)
    first = np.take_along_axis(values, is_valid.argmax(axis=-1, keepdims=True), axis=-1)
    return np.where(is_valid, values - first, 0.0)


def correlation_from_centred_sums(
    sxy: np.ndarray, sxx: np.ndarray, syy: np.ndarray
) -> np.ndarray:
    """Compute the correlation from centred sums of products; 0 where either variance is zero."""
    scale = np.sqrt(np.maximum(sxx, 0)) * np.sqrt(np.maximum(syy, 0))
    r = np.divide(sxy, scale, out=np.zeros_like(scale), where=scale > 0)
    return np.where(np.abs(r) > ROUNDING_NOISE, np.clip(r, -1, 1), 0.0)


def correlate_rows(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of overlapping months and the correlation over them, row by row."""
    overlap = ~np.isnan(x) & ~np.isnan(y)
    n = overlap.sum(axis=-1)
    dx = _shift_by_first_value(x, overlap)
    dy = _shift_by_first_value(y, overlap)

    def centred_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.vecdot(a, b) - a.sum(axis=-1) * b.sum(axis=-1) / np.maximum(n, 1)

    return n, correlation_from_centred_sums(
        centred_dot(dx, dy), centred_dot(dx, dx), centred_dot(dy, dy)
    )


def _correlation_from_raw_sums(
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy
) -> tuple[np.ndarray, np.ndarray]:
    """Return correlations from raw sums, and a mask of those made unstable by low variance."""
    safe_n = np.maximum(n, 1)
    sxx = sum_xx - sum_x**2 / safe_n
    syy = sum_yy - sum_y**2 / safe_n
    unstable = (sxx < CANCELLATION_LIMIT * sum_xx) | (syy < CANCELLATION_LIMIT * sum_yy)
    return (
        correlation_from_centred_sums(sum_xy - sum_x * sum_y / safe_n, sxx, syy),
        unstable,
    )


def correlate_all(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`correlate_rows` for all row pairs of ``x`` and ``y`` using matrix products.

    The few pairs that lose precision this way are recomputed directly.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    dx = _shift_by_first_value(x, has_x)
    dy = _shift_by_first_value(y, has_y).T
    mask_x = has_x.astype(float)
    mask_y = has_y.astype(float).T
    n = mask_x @ mask_y
    r, unstable = _correlation_from_raw_sums(
        n, dx @ mask_y, mask_x @ dy, dx**2 @ mask_y, mask_x @ dy**2, dx @ dy
    )
    for row in np.flatnonzero(unstable.any(axis=1)):
        r[row, unstable[row]] = correlate_rows(x[row], y[unstable[row]])[1]
    return n.astype(np.int64), r


def meter_set_correlation(
    reported: np.ndarray, total: np.ndarray, n_meters: np.ndarray
) -> np.ndarray:
    """Correlate reported volumes with the monthly ``total`` of a set of meters.

    ``n_meters`` is the number of those meters with a value in each month. Returns -1 if fewer than
    ``MIN_MONTHS`` months overlap.
    """
    n, r = correlate_rows(reported, np.where(n_meters > 0, total, np.nan))
    return np.where(n >= MIN_MONTHS, r, -1.0)


class MeterMatrix:
    """Meter series ordered by id, with precomputed arrays for scoring candidate meter sets."""

    def __init__(self, ids: np.ndarray, series: np.ndarray):
        self.ids, self.series = ids, series
        self.values = np.nan_to_num(series)
        self.present = np.isfinite(series).astype(float)
        self._squares = self.values**2

    def fits_after_step(
        self,
        reported: np.ndarray,
        total: np.ndarray,
        n_meters: np.ndarray,
        step: np.ndarray,
    ) -> np.ndarray:
        """Return :func:`meter_set_correlation` with each meter added (``step`` 1) or removed (-1).

        Additions are scored with matrix products, without building the new totals. Removals, and
        additions that lose precision this way, are recomputed in full.
        """
        has_report = ~np.isnan(reported)
        x = _shift_by_first_value(reported, has_report)
        y = total * has_report
        covered = has_report & (n_meters > 0)
        uncovered = has_report & (n_meters == 0)
        powers = np.column_stack([has_report, x, x**2])
        n, sum_x, sum_xx = (
            covered @ powers + self.present[:, uncovered] @ powers[uncovered]
        ).T
        added_y, added_xy, cross_term = (
            self.values @ np.column_stack([has_report, x, y])
        ).T
        sum_y = y.sum() + added_y
        sum_yy = y @ y + 2 * cross_term + self._squares @ has_report
        r, unstable = _correlation_from_raw_sums(
            n, sum_x, sum_y, sum_xx, sum_yy, x @ y + added_xy
        )
        correlations = np.where(n >= MIN_MONTHS, r, -1.0)
        recompute_idx = np.flatnonzero(unstable | (step < 0))
        signs = step[recompute_idx, None]
        totals = total + signs * self.values[recompute_idx]
        counts = n_meters + signs * self.present[recompute_idx]
        correlations[recompute_idx] = meter_set_correlation(reported, totals, counts)
        return correlations

"""Multivariate pollutant analysis: network-wide PCA and per-city anomaly detection."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, log1p, pandas_udf

from sensorlake.config import POLLUTANTS, READING_KEY
from sensorlake.functions.numeric import with_pushdown_barrier
from sensorlake.session import create_small_dataframe
from sensorlake.sources.storage import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

# A covariance matrix with an eigenvalue below this is treated as singular.
_MIN_EIGENVALUE = 1e-9

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "pollutant": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
        "n_used": pa.int64(),
    }
)


def filter_complete_readings(
    readings: DataFrame, pollutants: Iterable[str]
) -> DataFrame:
    """Keep readings in which every pollutant is non-null and non-negative."""
    return readings.where(" AND ".join(f"`{name}` >= 0" for name in pollutants))


def _log_transform(readings: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Return complete readings with ln(1 + value) of each pollutant as ``x0``, ``x1``, etc."""
    log_cols = [log1p(name).alias(f"x{i}") for i, name in enumerate(pollutants)]
    return filter_complete_readings(readings, pollutants).select(
        *READING_KEY, "pm2_5", *log_cols
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _covariances(size: int) -> Column:
    """Aggregate the upper triangle of the sample covariance matrix into a row-major array."""
    entries = (
        f"var_samp(x{i})" if i == j else f"covar_samp(x{i}, x{j})"
        for i, j in _upper_triangle_indices(size)
    )
    return expr(f"array({', '.join(entries)})")


def _to_symmetric_matrices(triangles: np.ndarray, size: int) -> np.ndarray:
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*triangles.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def compute_principal_components(
    readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Return the eigenvectors of the log-pollutant correlation matrix, or no rows if undefined."""
    names = list(pollutants)
    size = len(names)
    variance_check = expr(" AND ".join(f"min(x{i}) < max(x{i})" for i in range(size)))
    moments = _log_transform(readings, names).agg(
        count("*"), variance_check, _covariances(size)
    )
    n_used, all_have_variance, triangle = moments.first()
    rows = []
    if all_have_variance:
        covariance = _to_symmetric_matrices(np.array(triangle), size)
        stddevs = np.sqrt(covariance.diagonal())
        eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
        for component, (eigval, eigvec) in enumerate(
            zip(eigvals[::-1], eigvecs.T[::-1]), start=1
        ):
            loadings = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            rows += [
                (component, name, float(loading), float(eigval / size), n_used)
                for name, loading in zip(names, loadings)
            ]
    return create_small_dataframe(readings.sparkSession, rows, _LOADINGS_SCHEMA)


def _fit_city_baselines(
    log_readings: DataFrame, size: int, min_readings: int
) -> DataFrame:
    """Compute per-city means (``m0``...) and inverse covariances (``w0_0``..., null if singular)."""
    indices = _upper_triangle_indices(size)

    def invert_covariances(triangles: pd.Series) -> pd.DataFrame:
        matrices = _to_symmetric_matrices(np.stack(triangles), size)
        is_invertible = np.linalg.eigvalsh(matrices)[:, 0] >= _MIN_EIGENVALUE
        inverses = np.full_like(matrices, np.nan)
        inverses[is_invertible] = np.linalg.inv(matrices[is_invertible])
        return pd.DataFrame({f"w{i}_{j}": inverses[:, i, j] for i, j in indices})

    invert_udf = pandas_udf(
        invert_covariances, ", ".join(f"w{i}_{j} double" for i, j in indices)
    )
    means = [avg(f"x{i}").alias(f"m{i}") for i in range(size)]
    return (
        log_readings.groupBy("city_slug")
        .agg(count("*").alias("n_used"), *means, _covariances(size).alias("matrix"))
        .where(col("n_used") >= min_readings)
        .withColumn("matrix", invert_udf("matrix"))
        .select("*", "matrix.*")
        .drop("matrix")
    )


def detect_mix_anomalies(
    readings: DataFrame,
    pollutants: Iterable[str] = POLLUTANTS,
    min_readings: int = 100,
    min_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Find readings whose squared Mahalanobis distance from the city mean exceeds ``min_score``."""
    names = list(pollutants)
    size = len(names)
    log_readings = materialize(_log_transform(readings, names))
    # Materialize, or Catalyst moves the inversion after the join and repeats it for every reading.
    city_baselines = materialize(_fit_city_baselines(log_readings, size, min_readings))
    score_sql = " + ".join(
        f"{'' if i == j else '2 * '}w{i}_{j} * d{i} * d{j}"
        for i, j in _upper_triangle_indices(size)
    )
    return (
        log_readings.join(city_baselines, "city_slug")
        .selectExpr("*", *(f"x{i} - m{i} AS d{i}" for i in range(size)))
        .select(
            *READING_KEY,
            "pm2_5",
            with_pushdown_barrier(expr(score_sql)).alias("score"),
            "n_used",
        )
        .where(col("score") > min_score)
    )

"""Grouped ordinary least squares regression for a small number of features."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features are treated as collinear when the determinant of their correlation matrix is below this threshold.
_SINGULARITY_TOLERANCE = 1e-12


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *rest = matrix
    if not rest:
        return first_row[0]
    minors = ([row[:i] + row[i + 1 :] for row in rest] for i in range(len(first_row)))
    return sum(
        (-1) ** i * first_row[i] * _determinant(minor) for i, minor in enumerate(minors)
    )


def fit_least_squares(
    rows: DataFrame, group_cols: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``n_rows``, ``intercept``, a coefficient named after each feature, and ``rmse``.

    Input columns must not contain nulls. Estimates are null if the fit has no unique solution. Only aggregated
    moments are shuffled, so groups can be any size; each is then solved with Cramer's rule using column expressions.
    """
    variables = [*features, target]
    pairs = list(combinations_with_replacement(sorted(variables), 2))
    moments = rows.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        reduce(and_, (F.min(name) < F.max(name) for name in features)).alias(
            "all_vary"
        ),
        *(F.avg(name).alias(f"mean {name}") for name in variables),
        *(F.covar_pop(*pair).alias(" by ".join(pair)) for pair in pairs),
    )

    def covariance(*pair: str) -> Column:
        return F.col(" by ".join(sorted(pair)))

    def cramer_determinant(replaced_feature: str | None) -> Column:
        columns = [target if name == replaced_feature else name for name in features]
        return _determinant(
            [[covariance(row, column) for column in columns] for row in features]
        )

    determinant = cramer_determinant(None)
    is_full_rank = F.col("all_vary") & (
        determinant
        > _SINGULARITY_TOLERANCE
        * reduce(mul, (covariance(name, name) for name in features))
    )
    coefficients = moments.withColumn(
        "divisor", F.when(is_full_rank, determinant)
    ).withColumns(
        {name: cramer_determinant(name) / F.col("divisor") for name in features}
    )
    intercept = F.col(f"mean {target}") - sum(
        F.col(name) * F.col(f"mean {name}") for name in features
    )
    residual_variance = covariance(target, target) - sum(
        F.col(name) * covariance(name, target) for name in features
    )
    rmse = F.sqrt(F.abs(residual_variance))
    return coefficients.select(
        *group_cols,
        "n_rows",
        intercept.alias("intercept"),
        *features,
        rmse.alias("rmse"),
    )

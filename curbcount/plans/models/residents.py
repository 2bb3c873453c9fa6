"""Census-only models: PCA and income imputation. Both take the clean census layer."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import clamp, weighted_sum
from curbcount.operators.columns import create_literal_df
from curbcount.operators.moments import Moments, product_sums, to_matrix
from curbcount.operators.ranking import with_position
from curbcount.plans.batch.census import SHARE_DEFINITIONS, build_tract_profiles
from curbcount.sources.workspace import checkpoint

NUM_FOLDS = 5

# exp(x) is positive and finite as long as abs(x) does not exceed this limit.
_LOG_LIMIT = 709.0

_REGRESSION_TERMS = ["1D", *SHARE_DEFINITIONS, "log_per_head", "log_income"]

_LOADINGS_SCHEMA = "axis int, share string, loading double, variance_share double"


@dataclass(frozen=True)
class PrincipalComponents:
    """The principal components of the census shares."""

    tracts: DataFrame  # Component scores: tract_id, index_1, index_2, etc.
    axes: DataFrame  # One row per component and share, with the loading and explained variance ratio.


def compute_neighbourhood_indices(
    census: DataFrame, num_components: int = 3
) -> PrincipalComponents:
    """Project each tract's standardised shares onto the top ``num_components`` principal components."""
    tracts = checkpoint(
        build_tract_profiles(census).select("tract_id", *SHARE_DEFINITIONS)
    )
    moments = Moments.of(tracts, list(SHARE_DEFINITIONS))
    variances, components = moments.principal_axes()
    variance_ratios = variances / (variances.sum() or 1.0)
    standardised = tracts.withColumns(dict(zip(SHARE_DEFINITIONS, moments.z_scores())))
    score_cols = [
        weighted_sum(SHARE_DEFINITIONS, components[i]).alias(f"index_{i + 1}")
        for i in range(num_components)
    ]
    loadings = [
        {
            "axis": i + 1,
            "share": share,
            "loading": loading,
            "variance_share": variance_ratios[i],
        }
        for i in range(num_components)
        for share, loading in zip(SHARE_DEFINITIONS, components[i])
    ]
    return PrincipalComponents(
        standardised.select("tract_id", *score_cols),
        create_literal_df(census.sparkSession, loadings, _LOADINGS_SCHEMA),
    )


def _solve_least_squares(gram_matrix: np.ndarray) -> np.ndarray:
    """Regress the last term of a Gram matrix on the others and return the coefficients."""
    num_rows = max(gram_matrix[0, 0], 1)
    mean = gram_matrix[0, 1:] / num_rows
    scatter = gram_matrix[1:, 1:] - num_rows * np.outer(mean, mean)
    # The small ridge penalty only matters for constant or collinear features.
    ridge = 1e-9 * num_rows * np.eye(len(mean) - 1)
    slopes = np.linalg.solve(scatter[:-1, :-1] + ridge, scatter[:-1, -1])
    return np.array([mean[-1] - slopes @ mean[:-1], *slopes])


def _fit_base_and_adjustment(
    gram_matrices: np.ndarray, held_out_folds: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shares-only coefficients and their per capita income adjustment on the training folds."""
    incomplete_gram, complete_gram = np.delete(
        gram_matrices, list(held_out_folds), axis=0
    ).sum(axis=0)
    base_gram = incomplete_gram + complete_gram
    base_gram[-2, :] = base_gram[:, -2] = 0
    base_coefs = _solve_least_squares(base_gram)
    return base_coefs, _solve_least_squares(complete_gram) - base_coefs


def _estimate_adjustment_weight(gram_matrices: np.ndarray, fold: int) -> float:
    """Return the cross-validated adjustment weight minus two standard errors, clipped to [0, 1]."""
    cross_product = adjustment_sum_sq = residual_sum_sq = tract_count = 0.0
    for validation_fold in set(range(NUM_FOLDS)) - {fold}:
        base_coefs, adjustment = _fit_base_and_adjustment(
            gram_matrices, {fold, validation_fold}
        )
        residual_coefs = np.append(-base_coefs, 1)
        adjustment = np.append(adjustment, 0)
        gram = gram_matrices[validation_fold, 1]
        cross_product = cross_product + residual_coefs @ gram @ adjustment
        adjustment_sum_sq = adjustment_sum_sq + adjustment @ gram @ adjustment
        residual_sum_sq = residual_sum_sq + residual_coefs @ gram @ residual_coefs
        tract_count = tract_count + gram[0, 0]
    if adjustment_sum_sq <= 0:
        return 0.0
    return float(
        np.clip(
            cross_product / adjustment_sum_sq
            - 2 * np.sqrt(max(residual_sum_sq, 0) / tract_count / adjustment_sum_sq),
            0,
            1,
        )
    )


def _cross_fit(tracts: DataFrame) -> Column:
    """Return out-of-fold log income predictions. One aggregation computes all the Gram matrices."""
    gram_matrices = np.zeros(
        (NUM_FOLDS, 2, len(_REGRESSION_TERMS), len(_REGRESSION_TERMS))
    )
    fold_ranges = np.tile([np.inf, -np.inf], (NUM_FOLDS, 1))
    log_per_capita = F.col("log_per_head")
    labelled = tracts.dropna(subset="log_income").withColumn(
        "complete", log_per_capita.isNotNull()
    )
    grouped = labelled.fillna(0, ["log_per_head"]).groupBy("fold", "complete")
    fold_stats = grouped.agg(
        product_sums(_REGRESSION_TERMS), F.min(log_per_capita), F.max(log_per_capita)
    )
    for fold, is_complete, sums, *bounds in fold_stats.collect():
        gram_matrices[fold, int(is_complete)] = to_matrix(sums)
        if is_complete:
            fold_ranges[fold] = bounds

    def predict_fold(fold: int) -> Column:
        base_coefs, adjustment = _fit_base_and_adjustment(gram_matrices, {fold})
        training_ranges = np.delete(fold_ranges, fold, axis=0)
        terms = [F.lit(1.0), *SHARE_DEFINITIONS]
        adjusted_prediction = weighted_sum(
            [*terms, log_per_capita],
            base_coefs + _estimate_adjustment_weight(gram_matrices, fold) * adjustment,
        )
        is_in_range = log_per_capita.between(
            float(training_ranges[:, 0].min()), float(training_ranges[:, 1].max())
        )
        return F.when(is_in_range, adjusted_prediction).otherwise(
            weighted_sum(terms, base_coefs[:-1])
        )

    return F.get(F.array(*map(predict_fold, range(NUM_FOLDS))), "fold")


def impute_income(census: DataFrame) -> DataFrame:
    """Estimate every tract's median income and use the estimates to fill missing values.

    Tracts are assigned round-robin to five folds and predicted out of fold, so the observed
    incomes can be used to evaluate the estimates. A base model uses only the census shares.
    Where per capita income is within the range of the training folds, it adjusts the base
    prediction with a weight cross-validated on those folds.
    """
    tracts = checkpoint(
        with_position(build_tract_profiles(census), ["tract_id"]).selectExpr(
            "tract_id",
            f"CAST(position % {NUM_FOLDS} AS INT) AS fold",
            "median_income",
            "ln(median_income) AS log_income",
            "ln(income_per_capita) AS log_per_head",
            *SHARE_DEFINITIONS,
        )
    )
    estimated_income = F.exp(clamp(_cross_fit(tracts), -_LOG_LIMIT, _LOG_LIMIT)).alias(
        "estimated_income"
    )
    predictions = tracts.select("tract_id", "fold", "median_income", estimated_income)
    return predictions.withColumn(
        "filled_income", F.coalesce("median_income", "estimated_income")
    )

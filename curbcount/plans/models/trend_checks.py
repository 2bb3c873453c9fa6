"""Robustness checks for the dashboard trend lines. Input comes from ``trend_points``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcount.operators.joins import pad_groups
from curbcount.operators.robust_lines import fit_huber_lines
from curbcount.operators.sampling import bootstrap_slopes
from curbcount.plans.dashboard.trend_lines import get_trend_names, fit_trend_lines
from curbcount.sources.workspace import checkpoint

NUM_RESAMPLES = 1000


def bootstrap_slope_intervals(
    points: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each trend line's slope with its bootstrap percentile interval."""
    points = checkpoint(points)
    tail_probability = (1 - confidence) / 2
    slopes = bootstrap_slopes(points, "tract", ["fit"], num_resamples, seed)
    intervals = slopes.groupBy(
        "fit"
    ).agg(  # One value per resample, so these groups are small.
        F.percentile("slope", tail_probability).alias("slope_low"),
        F.percentile("slope", 1 - tail_probability).alias("slope_high"),
    )
    return (
        fit_trend_lines(points)
        .select("fit", "points", "slope")
        .join(intervals, "fit", "left")
    )


def fit_robust_lines(points: DataFrame) -> DataFrame:
    """Refit each trend line with Huber loss and include its least-squares slope for comparison."""
    return fit_huber_lines(pad_groups(checkpoint(points), fit=get_trend_names()), "fit")

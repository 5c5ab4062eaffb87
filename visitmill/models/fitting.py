"""Fitting iterative models to convergence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

# Safety limit for fits that fail to converge; a well-behaved fit stops much earlier.
MAX_ITERATIONS = 2000


def fit_until_converged(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit ``estimator`` to its configured tolerance, raising ``ArithmeticError`` if it reaches the iteration limit."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(examples)
    summary = model.summary
    if (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    ) >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{type(estimator).__name__} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model

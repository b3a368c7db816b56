"""Aggregate metrics for evaluating forecasts against actual sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when

from shelfcast.config import TWEEDIE_POWER


def mse(sales: Column, forecast: Column) -> Column:
    """Compute the mean squared error."""
    return avg(F.pow(forecast - sales, 2))


def rmse(sales: Column, forecast: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(sales, forecast))


def r2(sales: Column, forecast: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if sales are constant."""
    unexplained_fraction = try_divide(mse(sales, forecast), var_pop(sales))
    return when(F.min(sales) < F.max(sales), 1 - unexplained_fraction)


def tweedie_deviance(
    sales: Column, forecast: Column, power: float = TWEEDIE_POWER
) -> Column:
    """Compute the mean Tweedie deviance, skipping non-positive forecasts, where it is undefined."""
    if not 1 < power < 2:
        raise ValueError(f"the Tweedie power must lie between 1 and 2, not {power}")
    one_minus_p, two_minus_p = 1 - power, 2 - power
    half_deviance = (
        F.pow(sales, two_minus_p) / (one_minus_p * two_minus_p)
        - sales * F.pow(forecast, one_minus_p) / one_minus_p
        + F.pow(forecast, two_minus_p) / two_minus_p
    )
    return 2 * avg(when(forecast > 0, half_deviance))

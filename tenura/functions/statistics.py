"""P-values and effect size labels.

Spark SQL has no incomplete gamma or beta function, so p-values use the Commons Math library that ships with
Spark. The calls use reflection and are intended for tables with one row per test.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, java_method, lit, log1p, when

# Minimum absolute effect size for each magnitude label, in ascending order.
EFFECT_MAGNITUDES = {"negligible": 0.0, "small": 0.1, "moderate": 0.3, "large": 0.5}

# Smaller p-values lose precision near underflow and are reported as 0.
MIN_P_VALUE = 1e-300
# At or above this value, dof / (dof + t^2) is too close to 1 for the incomplete beta function to be accurate.
_NORMAL_APPROX_DOF = 1e7


def effect_magnitude(effect: Column) -> Column:
    """Return the magnitude label for the absolute effect size, or null for null input."""
    thresholds_desc = reversed(EFFECT_MAGNITUDES.items())
    return coalesce(
        *(
            when(F.abs(effect) >= threshold, label)
            for label, threshold in thresholds_desc
        )
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 1 for zero degrees of freedom."""
    upper_tail = _special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    return when(dof == 0, 1.0).when(statistic.isNotNull() & (dof > 0), upper_tail)


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-tailed Student's t p-value, or null if either argument is null."""
    t_squared = statistic * statistic
    exact = _special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, lit(0.5)
    )
    # Hill's normalizing transformation (CACM algorithm 395), whose error falls with the square of dof.
    normal_approx = chi_square_p_value((dof - 0.5) * log1p(t_squared / dof), lit(1))
    return when(dof >= _NORMAL_APPROX_DOF, normal_approx).when(
        statistic.isNotNull() & (dof > 0), exact
    )


def _special_function(class_name: str, method: str, *arguments: Column) -> Column:
    value = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *arguments
    ).cast("double")
    return when(value < MIN_P_VALUE, 0.0).otherwise(value)

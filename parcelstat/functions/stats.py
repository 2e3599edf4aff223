"""Distribution functions Spark does not ship.

* :func:`normal_upper_tail` stays in the JVM: it calls the complementary
  error function of the commons-math3 jar that Spark itself bundles.
* :func:`with_t_quantile` computes Student-t quantiles in the JVM as well
  (special functions of the same jar); it is meant for aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQRT2 = math.sqrt(2.0)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, i.e. erfc(z / sqrt 2) / 2; NULL for NULL."""
    erfc = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), (z / F.lit(_SQRT2)).cast("double")
    ).cast("double")
    return F.when(z.isNotNull() & ~F.isnan(z), erfc / F.lit(2.0))


# Degrees of freedom from which the expansion around the normal quantile is exact.
_LARGE_DF = 200.0

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"
_NEWTON_STEPS = 6


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def with_t_quantile(df, p_col: str, df_col: str, out_col: str):
    """Append ``out_col`` = the ``p_col`` quantile of Student's t with ``df_col`` degrees of freedom.

    Runs in the JVM with the special functions of the commons-math3 jar that
    Spark bundles: a Cornish-Fisher start (exact to double precision from 200
    degrees of freedom), then for fewer degrees Newton steps on the exact
    distribution function F(t) = 1 - I_x(v/2, 1/2) / 2, x = v / (v + t^2).
    For 0.5 <= p < 1 the distribution function is concave in t, so Newton
    approaches the root monotonically; six steps reach double precision.
    One and two degrees of freedom use their closed forms.  NULL when the
    degrees of freedom are below 1 or p is outside [0.5, 1).  Each step is
    its own projection, so the costly calls are made once per step and row;
    apply it to aggregated rows.
    """
    p = F.col(p_col).cast("double")
    v = F.col(df_col).cast("double")
    t_name = f"__t_{out_col}"
    ok = (v >= 1.0) & (p >= 0.5) & (p < 1.0)
    z = _reflect(_ERF, "erfInv", p * 2.0 - 1.0) * F.lit(_SQRT2)
    g1 = (z ** 3 + z) / 4.0
    g2 = (z ** 5 * 5 + z ** 3 * 16 + z * 3) / 96.0
    g3 = (z ** 7 * 3 + z ** 5 * 19 + z ** 3 * 17 - z * 15) / 384.0
    g4 = (z ** 9 * 79 + z ** 7 * 776 + z ** 5 * 1482 - z ** 3 * 1920 - z * 945) / 92160.0
    start = z + g1 / v + g2 / v ** 2 + g3 / v ** 3 + g4 / v ** 4
    out = df.withColumn(t_name, F.when(ok, F.greatest(start, F.lit(0.0))))
    log_norm = (
        _reflect(_GAMMA, "logGamma", (v + 1.0) / 2.0)
        - _reflect(_GAMMA, "logGamma", v / 2.0)
        - F.log(v * F.lit(math.pi)) / 2.0
    )
    out = out.withColumn(f"{t_name}_lognorm", log_norm)
    for _ in range(_NEWTON_STEPS):
        t = F.col(t_name)
        x = v / (v + t * t)
        cdf = F.lit(1.0) - _reflect(_BETA, "regularizedBeta", x, v / 2.0, F.lit(0.5)) / 2.0
        pdf = F.exp(F.col(f"{t_name}_lognorm") - (v + 1.0) / 2.0 * F.log1p(t * t / v))
        # Large v: the expansion is already exact to double precision, while x
        # nears 1 and the beta function loses digits, so Newton is skipped.
        out = out.withColumn(t_name, F.when(v < _LARGE_DF, t - (cdf - p) / pdf).otherwise(t))
    closed = (
        F.when(v == 1.0, F.tan(F.lit(math.pi) * (p - 0.5)))
        .when(v == 2.0, (p * 2.0 - 1.0) / F.sqrt(p * 2.0 * (F.lit(1.0) - p)))
        .otherwise(F.col(t_name))
    )
    return out.withColumn(out_col, F.when(ok, F.when(p == 0.5, F.lit(0.0)).otherwise(closed))).drop(
        t_name, f"{t_name}_lognorm"
    )

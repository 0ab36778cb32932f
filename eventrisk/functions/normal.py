"""Standard-normal quantile as a Column expression.

Spark SQL has no inverse normal CDF. This is Wichura's algorithm AS 241
(PPND16, Applied Statistics 37, 1988), accurate to about 1e-16, written with
``when`` so it stays in generated code instead of a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of AS 241 (PPND16), in the published order: numerator a0..a7 and
# denominator b1..b7 for |q| <= 0.425; c0..c7, d1..d7 for r <= 5; e0..e7,
# f1..f7 beyond.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs, x):
    out = None
    for c in reversed(coefs):
        out = F.lit(c) if out is None else out * x + F.lit(c)
    return out


def _poly_py(coefs, x):
    out = 0.0
    for c in reversed(coefs):
        out = out * x + c
    return out


def normal_quantile(p: Column) -> Column:
    """Quantile of the standard normal at probability ``p`` (NULL outside (0, 1))."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    tail_p = F.least(p, F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(F.abs(q) <= 0.425, central)
            .otherwise(signed_tail))


def normal_quantile_py(p: float) -> float:
    """The same algorithm for a Python float, for small driver-side tables."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _poly_py(_A, r) / _poly_py(_B, r)
    r = math.sqrt(-math.log(min(p, 1.0 - p)))
    if r <= 5.0:
        val = _poly_py(_C, r - 1.6) / _poly_py(_D, r - 1.6)
    else:
        val = _poly_py(_E, r - 5.0) / _poly_py(_F, r - 5.0)
    return -val if q < 0 else val


def two_sided_p(z: float) -> float:
    """``2 (1 - Phi(|z|))`` computed as ``erfc(|z| / sqrt 2)``, exact in the far tail."""
    return math.erfc(abs(z) / math.sqrt(2.0))

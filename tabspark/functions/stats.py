"""Statistical column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[i] * x**i)."""
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


# Coefficients of Wichura's algorithm AS 241 (PPND16), Applied Statistics 37
# (1988): rational approximations for the central region and the two tails.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2,
      7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5,
      2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal distribution function, for 0 < p < 1.

    Evaluated inside the query plan (AS 241, about 16 digits), so no Python
    runs per row.
    """
    q = p - 0.5
    central = q * _poly(_A, 0.180625 - q * q) / _poly(_B, 0.180625 - q * q)
    r_tail = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    near = _poly(_C, r_tail - 1.6) / _poly(_D, r_tail - 1.6)
    far = _poly(_E, r_tail - 5.0) / _poly(_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p <= 0) | (p >= 1), F.lit(None).cast("double")) \
        .when(F.abs(q) <= 0.425, central).otherwise(tail)

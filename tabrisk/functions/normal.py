"""Standard normal density, distribution and quantile functions as Spark column expressions.

Spark has no erf, so these use published rational approximations that reach double precision:
the cumulative distribution after Hart (1968) as given by West (2005), and the quantile function
by Wichura's algorithm AS 241 (1988).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _poly(x: Column, coefficients: list[float]) -> Column:
    """Horner evaluation of c[0] + c[1] x + ... for a column x."""
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def norm_pdf(z: Column) -> Column:
    return F.exp(-0.5 * z * z) / F.lit(SQRT_2PI)


# Hart (1968) rational approximation coefficients, lowest order first.
_HART_NUM = [220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383,
             6.37396220353165, 0.700383064443688, 3.52624965998911e-02]
_HART_DEN = [440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674,
             86.7807322029461, 16.064177579207, 1.75566716318264, 8.83883476483184e-02]


def norm_cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal Z."""
    a = F.abs(z)
    e = F.exp(-0.5 * a * a)
    near = e * _poly(a, _HART_NUM) / _poly(a, _HART_DEN)
    cf = a + F.lit(0.65)
    cf = a + F.lit(4.0) / cf
    cf = a + F.lit(3.0) / cf
    cf = a + F.lit(2.0) / cf
    cf = a + F.lit(1.0) / cf
    far = e / cf / F.lit(SQRT_2PI)
    tail = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(z > 0, F.lit(1.0) - tail).otherwise(tail)


def norm_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, accurate in the upper tail."""
    return norm_cdf(-z)


# AS 241 (PPND16) coefficients, lowest order first.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]


def norm_ppf(p: Column) -> Column:
    """The standard normal quantile of probability p in (0, 1)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(r_central, _A) / _poly(r_central, _B)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    r1 = r - F.lit(1.6)
    r2 = r - F.lit(5.0)
    tail = F.when(r <= 5.0, _poly(r1, _C) / _poly(r1, _D)).otherwise(_poly(r2, _E) / _poly(r2, _F))
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(tail)


def with_norm_ppf(df, p: str, out: str):
    """Adds ``out`` = norm_ppf(p) in stages, so that the optimizer keeps the shared pieces as
    columns instead of repeating them inside one large expression."""
    pc = F.col(p)
    staged = df.withColumn("_ppf_q", pc - F.lit(0.5)) \
        .withColumn("_ppf_r", F.sqrt(-F.log(F.least(pc, F.lit(1.0) - pc))))
    staged = staged.withColumn("_ppf_rc", F.lit(0.180625) - F.col("_ppf_q") * F.col("_ppf_q")) \
        .withColumn("_ppf_r1", F.col("_ppf_r") - F.lit(1.6)) \
        .withColumn("_ppf_r2", F.col("_ppf_r") - F.lit(5.0))
    central = F.col("_ppf_q") * _poly(F.col("_ppf_rc"), _A) / _poly(F.col("_ppf_rc"), _B)
    tail = F.when(F.col("_ppf_r") <= 5.0, _poly(F.col("_ppf_r1"), _C) / _poly(F.col("_ppf_r1"), _D)) \
        .otherwise(_poly(F.col("_ppf_r2"), _E) / _poly(F.col("_ppf_r2"), _F))
    tail = F.when(F.col("_ppf_q") < 0, -tail).otherwise(tail)
    value = F.when(F.abs(F.col("_ppf_q")) <= 0.425, central).otherwise(tail)
    return staged.withColumn(out, value).drop("_ppf_q", "_ppf_r", "_ppf_rc", "_ppf_r1", "_ppf_r2")

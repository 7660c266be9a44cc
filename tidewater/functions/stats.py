"""Statistical column expressions that stay inside the JVM (no Python per row)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), Algorithm AS241 "PPND16": coefficients of the rational
# approximations to the standard normal quantile, lowest power first.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
            4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
            1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
            1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
            2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
            7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15]


def horner(x: Column, coefficients: Sequence[float]) -> Column:
    """Polynomial with the given coefficients (lowest power first) at ``x``."""
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def tail_root(p: Column) -> Column:
    """What `normal_quantile` is a function of in the tails: sqrt(-ln(min(p, 1 - p)))."""
    return F.sqrt(-F.log(F.when(p - F.lit(0.5) <= 0, p).otherwise(F.lit(1.0) - p)))


def normal_quantile(p: Column, r: Column | None = None) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), accurate to about 1e-16.

    The expression repeats ``p`` and ``r``, its `tail_root`, dozens of times.  Over
    many rows, give both as columns computed before: written out each time, they
    make more code than Spark can compile."""
    r = tail_root(p) if r is None else r
    q = p - F.lit(0.5)
    r_mid = F.lit(0.180625) - q * q
    mid = q * horner(r_mid, _AS241_A) / horner(r_mid, _AS241_B)
    near = horner(r - F.lit(1.6), _AS241_C) / horner(r - F.lit(1.6), _AS241_D)
    far = horner(r - F.lit(5.0), _AS241_E) / horner(r - F.lit(5.0), _AS241_F)
    return F.when(F.abs(q) <= 0.425, mid).otherwise(F.signum(q) * F.when(r <= 5.0, near).otherwise(far))


def chi2_sf_even(stat: Column, dof: int) -> Column:
    """Upper tail of a chi-square with an even number of degrees of freedom.

    ``P(X > s) = exp(-s/2) * sum_{j < dof/2} (s/2)^j / j!``, each term
    computed in log space so large statistics underflow cleanly to 0.
    """
    if dof <= 0 or dof % 2:
        raise ValueError("dof must be a positive even number")
    half = stat / 2.0
    terms = [F.exp(-half)]
    for j in range(1, dof // 2):
        terms.append(F.exp(-half + F.lit(float(j)) * F.log(half) - F.lit(math.lgamma(j + 1))))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.when(stat.isNull(), None).when(stat <= 0, F.lit(1.0)).otherwise(total)

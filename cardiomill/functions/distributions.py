"""Distribution functions missing from Spark SQL: the normal quantile and the upper tail of the F distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

# Coefficients of the three rational approximations to the normal quantile in Wichura's algorithm AS 241 (1988).
# Each is a (numerator, denominator) pair, highest power first.
CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065514,
        133.14166789178438,
        3.3871328727963666,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586596,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
NEAR_TAIL_COEFFICIENTS = (
    (
        7.745450142783414e-4,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632046,
        5.769497221460691,
        4.630337846156545,
        1.4234371107496836,
    ),
    (
        1.0507500716444168e-9,
        5.475938084995345e-4,
        0.015198666563616457,
        0.14810397642748007,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-7,
        2.7115555687434876e-5,
        0.0012426609473880784,
        0.026532189526576123,
        0.2965605718285049,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501104,
    ),
    (
        2.0442631033899398e-15,
        1.421511758316446e-7,
        1.8463183175100547e-5,
        7.868691311456133e-4,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def _rational_function_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    def polynomial_sql(coeffs: Sequence[float]) -> str:
        return reduce(
            lambda acc, coeff: f"({acc} * {x} + {coeff!r}D)",
            coeffs[1:],
            f"{coeffs[0]!r}D",
        )

    return " / ".join(map(polynomial_sql, coefficients))


def normal_quantile(p: str) -> str:
    """Return SQL for the standard normal quantile of column `p`, which must be strictly between 0 and 1."""
    r = f"sqrt(-ln(least({p}, 1 - {p})))"
    return f"""case
        when abs({p} - 0.5D) <= 0.425D then ({p} - 0.5D) * {_rational_function_sql(CENTRAL_COEFFICIENTS, f"({p} * (1 - {p}) - 0.069375D)")}
        when {r} <= 5 then sign({p} - 0.5D) * {_rational_function_sql(NEAR_TAIL_COEFFICIENTS, f"({r} - 1.6D)")}
        else sign({p} - 0.5D) * {_rational_function_sql(FAR_TAIL_COEFFICIENTS, f"({r} - 5)")}
    end"""


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Evaluate the regularised incomplete beta function using its hypergeometric series.

    The terms decrease when `x` is below the mean of the beta distribution.
    """
    if x <= 0:
        return 0.0
    term = total = 1.0
    k = 0
    while term > 1e-17 * total:
        term *= x * (a + b + k) / (a + 1 + k)
        total += term
        k += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total / a * math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta)


def f_upper_tail(score: float, between: int, within: int) -> float:
    """Return the p-value P(F > score) for the given degrees of freedom, or NaN if `score` is NaN."""
    if not math.isfinite(score):
        return score if math.isnan(score) else 0.0
    a = within / 2
    b = between / 2
    denominator = within + between * score
    if within / denominator < (a + 1) / (a + b + 2):
        return _incomplete_beta(a, b, within / denominator)
    return 1 - _incomplete_beta(b, a, between * score / denominator)

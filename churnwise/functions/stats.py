"""P-values of the two drift tests, from their summary statistics.

These run on one summary row per feature (statistic and sample sizes), never
on the data itself.

* Two-sample Kolmogorov-Smirnov, two-sided: exact for samples up to
  ``EXACT_LIMIT`` values per side, by counting the monotone lattice paths
  from (0, 0) to (m, n) that stay strictly inside the band
  ``|i/m - j/n| < D`` (Hodges, 1958), or in closed form for equal sizes; beyond that the asymptotic Kolmogorov
  distribution at ``m*n/(m+n)``.
* Chi-squared upper tail for integer degrees of freedom, in closed form.
"""

from __future__ import annotations

import math

import numpy as np

EXACT_LIMIT = 10_000


def ks_exact_pvalue(d: float, m: int, n: int) -> float:
    """P(D >= d) for two samples of sizes m and n under the null hypothesis.

    Paths are walked one anti-diagonal (i + j = s) at a time, each diagonal a
    vector operation over the band of points still inside; entries hold the
    share of paths, not counts, so no value overflows.
    """
    if m <= 0 or n <= 0:
        return 1.0
    if m == n:
        return ks_equal_sizes_pvalue(d, n)
    h = int(round(d * m * n))
    if h <= 0:
        return 1.0
    if min(m, n) >= 30 and d * math.sqrt(m * n / (m + n)) > TAIL_CUTOFF:
        # far in the tail: the p-value is below 1e-9 either way
        return ks_asymptotic_pvalue(d, m, n)
    total = m + n
    prev_lo, prev = 0, np.ones(1)
    for s in range(1, total + 1):
        # inside the band: |i*n - (s-i)*m| < h  <=>  |i*(m+n) - s*m| < h
        lo = max(max(0, s - n), (s * m - h) // total + 1)
        hi = min(min(m, s), -(-(s * m + h) // total) - 1)
        if hi < lo:
            return 1.0
        i = np.arange(lo, hi + 1, dtype=np.float64)
        cur = np.zeros(hi - lo + 1)
        prev_hi = prev_lo + len(prev) - 1
        # from (i-1, j): needs i-1 in [prev_lo, prev_hi]
        a, b = max(lo, prev_lo + 1), min(hi, prev_hi + 1)
        if a <= b:
            cur[a - lo:b - lo + 1] += i[a - lo:b - lo + 1] / s * prev[a - 1 - prev_lo:b - prev_lo]
        # from (i, j-1): needs i in [prev_lo, prev_hi]
        a, b = max(lo, prev_lo), min(hi, prev_hi)
        if a <= b:
            cur[a - lo:b - lo + 1] += (s - i[a - lo:b - lo + 1]) / s * prev[a - prev_lo:b - prev_lo + 1]
        prev_lo, prev = lo, cur
    inside = prev[m - prev_lo] if prev_lo <= m < prev_lo + len(prev) else 0.0
    return float(min(1.0, max(0.0, 1.0 - inside)))


def ks_equal_sizes_pvalue(d: float, n: int) -> float:
    """The exact p-value for two samples of n values each, in closed form.

    With h = d * n it is 2 * sum over k >= 1 of (-1)^(k-1) * C(2n, n - k*h) / C(2n, n)
    (Gnedenko and Korolyuk, 1951).
    """
    h = int(round(d * n))
    if h <= 0:
        return 1.0
    middle = 2 * math.lgamma(n + 1)
    total = 0.0
    for k in range(1, n // h + 1):
        term = math.exp(middle - math.lgamma(n - k * h + 1) - math.lgamma(n + k * h + 1))
        total += -term if k % 2 == 0 else term
        if term < 1e-17:
            break
    return float(min(1.0, max(0.0, 2 * total)))


#: Effective-size-scaled statistic beyond which the tail is below 1e-9.
TAIL_CUTOFF = 3.8


def kolmogorov_sf(x: float) -> float:
    """Upper tail of the Kolmogorov distribution, Q(x) = 2 sum (-1)^(k-1) e^(-2 k^2 x^2)."""
    if x <= 0:
        return 1.0
    if x < 0.2:
        return 1.0
    total = 0.0
    for k in range(1, 101):
        term = 2.0 * (-1) ** (k - 1) * math.exp(-2.0 * k * k * x * x)
        total += term
        if abs(term) < 1e-16:
            break
    return float(min(1.0, max(0.0, total)))


def ks_asymptotic_pvalue(d: float, m: int, n: int) -> float:
    """Asymptotic two-sided p-value at the effective size m*n/(m+n)."""
    if m <= 0 or n <= 0:
        return 1.0
    en = m * n / (m + n)
    return kolmogorov_sf(d * math.sqrt(en))


def ks_pvalue(d: float, m: int, n: int, exact_limit: int = EXACT_LIMIT) -> float:
    """Two-sided p-value: exact while both sides hold at most ``exact_limit`` values."""
    if m <= 0 or n <= 0:
        return 1.0
    if max(m, n) <= exact_limit:
        return ks_exact_pvalue(d, m, n)
    return ks_asymptotic_pvalue(d, m, n)


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-squared distribution with integer degrees of freedom."""
    if dof <= 0:
        return 1.0
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for k in range(1, dof // 2):
            term *= half / k
            total += term
        return float(min(1.0, math.exp(-half) * total))
    total = math.erfc(math.sqrt(half))
    if dof > 1:
        # sum_{k=1}^{(dof-1)/2} half^(k-1/2) / Gamma(k+1/2), times e^-half
        term = math.sqrt(half) / math.gamma(1.5)
        acc = term
        for k in range(2, (dof - 1) // 2 + 1):
            term *= half / (k - 0.5)
            acc += term
        total += math.exp(-half) * acc
    return float(min(1.0, max(0.0, total)))

"""Array-of-double column expressions: dot products, distances, sigmoid, powers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(arr: Column, weights: Sequence[float], bias: float | None = None) -> Column:
    """Sum of arr[i] * weights[i] (+ bias), unrolled so it compiles to plain arithmetic."""
    terms = [F.get(arr, i) * F.lit(float(w)) for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total + F.lit(float(bias)) if bias is not None else total


def sq_distance(arr: Column, point: Sequence[float]) -> Column:
    terms = [(F.get(arr, i) - F.lit(float(p))) * (F.get(arr, i) - F.lit(float(p))) for i, p in enumerate(point)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def softplus(z: Column) -> Column:
    """log(1 + e^z) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def powers(x: Column, degree: int) -> Column:
    """(x, x^2, ..., x^degree)."""
    return F.array(*[F.pow(x, F.lit(float(p))) for p in range(1, degree + 1)])


def monomials(a: Column, b: Column, degree: int) -> Column:
    """a^(i-j) * b^j for i = 0..degree and j = 0..i, constant first."""
    terms = []
    for i in range(degree + 1):
        for j in range(i + 1):
            terms.append(F.pow(a, F.lit(float(i - j))) * F.pow(b, F.lit(float(j))))
    return F.array(*terms)


def exact_width(features: Column, d: int) -> Column:
    """True when the array holds exactly ``d`` non-null numbers."""
    return (F.size(features) == d) & F.forall(features, lambda x: x.isNotNull())


def argmax_1based(scores: Sequence[Column]) -> Column:
    """1-based index of the largest score, the lowest index on exact ties."""
    arr = F.array(*scores)
    return F.array_position(arr, F.array_max(arr)).cast("int")

"""Column expressions for dense vectors stored as ``array<double>``."""

from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite


def is_valid_vector(col_name: str, rank: int) -> Column:
    """Check whether the vector has exactly ``rank`` elements, all finite."""
    return (F.size(col_name) == rank) & F.forall(col_name, is_finite)


def is_nonzero(col_name: str) -> Column:
    """Check whether the vector has at least one nonzero element."""
    return _max_abs(col_name) > 0


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two vector columns of length ``rank``, or null if either vector is null.

    The sum is unrolled because Spark generates code for arithmetic but interprets higher-order array functions.
    """
    terms = [f"`{left}`[{i}] * `{right}`[{i}]" for i in range(rank)]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return F.expr(terms[0])


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance."""
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def l2_normalize(col_name: str) -> Column:
    """Scale a nonzero vector to unit L2 norm, using ``hypot`` to avoid overflow and underflow."""
    return F.aggregate(
        col_name,
        F.lit(0.0),
        lambda acc, x: F.hypot(acc, x),
        lambda norm: F.transform(col_name, lambda x: F.try_divide(x, norm)),
    )


def _max_abs(col_name: str) -> Column:
    return F.greatest(F.array_max(col_name), -F.array_min(col_name))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

"""Whitens vectors: their main directions, each scaled to a variance of 1.

Blocks of centred rows are reduced to triangles by QR, and triangles to one,
so that no product of columns is ever summed and small variances keep their
digits.  The last triangle is as wide as a vector is long.  Reflections make it
bidiagonal, the qd algorithm with shifts (dqds) finds its singular values, and a
factorisation from both ends that meet in a twist gives each one's direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = np.finfo(float).eps
# Triangles that meet in one task, from the first round to the last.
_GROUPS = (4096, 64)


def _mirror(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, upper diagonal ``b`` and ``turn``: ``r @ turn`` is the bidiagonal matrix but for a rotation of its rows."""
    r, turn = r.astype(float), np.eye(len(r))
    for k in range(len(r)):
        u = _mirror(r[k:, k])
        r[k:, k:] -= np.outer(u, 2 * u @ r[k:, k:])
        if k < len(r) - 2:
            v = _mirror(r[k, k + 1:])
            r[k:, k + 1:] -= np.outer(2 * r[k:, k + 1:] @ v, v)
            turn[:, k + 1:] -= np.outer(2 * turn[:, k + 1:] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), turn


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step, with a shift for the next that is surely below the least value; None if ``shift`` was above it."""
    new_q, new_e, d, inverse = [], [], q[0] - shift, 0.0
    for k, below in enumerate(e):
        if d < 0 or d + below <= 0:
            return None
        inverse += 1 / d if d else np.inf
        new_q.append(d + below)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(below * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, 1 / (inverse + (1 / d if d else np.inf))


def singular_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling, by dqds."""
    found, blocks = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((k for k, x in enumerate(e) if x <= _EPS * _EPS * (moved + q[k + 1]) or x <= 1e-290), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            if 2 * q[0] < q[-1]:  # the least value is found at the end
                q, e = q[::-1], e[::-1]
            step = _qd_step(q, e, shift)
            while step is None:
                shift = shift / 4 if shift > 1e-290 else 0.0
                step = _qd_step([max(x, 1e-290) for x in q], e, shift)
            moved += shift
            q, e, shift = step
        found.append(moved + q[0])
    return np.sort(found)[::-1]


class _Twisted:
    """Factors of ``B.T @ B - value`` for a bidiagonal ``B``, from the top and from the bottom."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n, tiny = len(a), 1e-150 * (1 + np.abs(a).max())
        a = np.where(np.abs(a) < tiny, tiny, a)
        d, low = a * a, b / a[:-1]
        self.down, self.up, self.pivot = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n)
        s, p = np.full(n, -value), np.full(n, d[-1] - value)
        for k in range(n - 1):
            self.pivot[k] = d[k] + s[k] or tiny
            self.down[k] = low[k] * d[k] / self.pivot[k]
            s[k + 1] = self.down[k] * low[k] * s[k] - value
        self.pivot[-1] = d[-1] + s[-1] or tiny
        for k in range(n - 2, -1, -1):
            share = d[k] / (d[k] * low[k] ** 2 + p[k + 1] or tiny)
            self.up[k] = low[k] * share
            p[k] = p[k + 1] * share - value
        self.twist = int(np.abs(s + p + value).argmin())

    def vector(self) -> np.ndarray:
        """The direction whose product is least, from the twist outwards."""
        z = np.zeros(len(self.pivot))
        z[self.twist] = 1
        for k in range(self.twist - 1, -1, -1):
            z[k] = -self.down[k] * z[k + 1]
        for k in range(self.twist, len(z) - 1):
            z[k + 1] = -self.up[k] * z[k]
        return z / np.linalg.norm(z)

    def solve(self, y: np.ndarray) -> np.ndarray:
        z = y.copy()
        for k in range(len(z) - 1):
            z[k + 1] -= self.down[k] * z[k]
        z /= self.pivot
        for k in range(len(z) - 2, -1, -1):
            z[k] -= self.down[k] * z[k + 1]
        return z / np.linalg.norm(z)


def directions(a: np.ndarray, b: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix, a column for each of the given ``squares``.

    Nearly equal values say little about each single direction; theirs are
    made to stand at right angles to each other while they are found.
    """
    rng, columns = np.random.default_rng(0), []
    for k, value in enumerate(squares):
        factors = _Twisted(a, b, value)
        z = factors.vector()
        near = [columns[j] for j in range(k) if squares[j] - value < 1e-3 * squares[j]]
        if near:
            near = np.stack(near, 1)
            if np.abs(near.T @ z).max() > 1e-8:
                z = rng.normal(size=len(a))
                for _ in range(4):
                    z = factors.solve(z - near @ (near.T @ z))
            for _ in range(3):
                z -= near @ (near.T @ z)
                z /= np.linalg.norm(z)
        columns.append(z)
    return np.stack(columns, 1) if columns else np.zeros((len(a), 0))


@dataclass
class Whitening:
    """``n`` vectors with the given ``sums``; ``axes`` holds a unit column for each of the falling ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @staticmethod
    def of_triangle(r: np.ndarray, n: int, sums: np.ndarray, components: int) -> "Whitening":
        """From a triangle with the same products of columns as the centred rows."""
        a, b, turn = bidiagonal(r)
        squares = singular_squares(a, b)
        # What rounding alone leaves is no variance.
        squares = squares[:components][squares[:components] > (len(r) * _EPS) ** 2 * max(squares.max(initial=0), float(sums @ sums) / max(n, 1))]
        return Whitening(n, sums, turn @ directions(a, b, squares), squares / n, float((r * r).sum()) / n)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.n * rows - self.sums) / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.axes / np.sqrt(self.variances)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square upper triangle of the rows' QR factorisation, filled up with zeros."""
    r = np.linalg.qr(rows, "r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def usable(vector: str | Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 8) -> Whitening:
    """Learns from the column ``vector`` of all rows, arrays of numbers of one length.

    Rows with a vector that is not ``usable`` are left out.  Sums of whole
    numbers are exact.  Directions along which the vectors don't differ are no
    components, so there may be fewer than asked for, and none for an empty table.
    """
    rows = vectors.select(F.col(vector).alias("vector")).where(usable("vector"))
    n = rows.count()
    whole = rows.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    number = np.int64 if whole else np.float64

    def add_up(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((np.stack(p["vector"]).astype(number).sum(0) for p in parts if len(p)), 0)
        if np.ndim(total):
            yield pd.DataFrame({"entry": np.arange(len(total)), "total": total})

    totals = rows.mapInPandas(add_up, f"entry long, total {'long' if whole else 'double'}").groupBy("entry").agg(
        F.sum("total").alias("total")).orderBy("entry").collect()
    sums = np.array([t["total"] for t in totals], number)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    def reduce_rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, len(sums)))
        for p in parts:
            if len(p):
                r = _triangle(np.vstack([r, centre.centred(np.stack(p["vector"]).astype(number))]))
        if len(r):
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "r": [r.ravel()]})

    def reduce_triangles(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        r = _triangle(np.stack(group.sort_values("block")["r"]).reshape(-1, len(sums)))
        return pd.DataFrame({"block": [key[0]], "r": [r.ravel()]})

    blocks = rows.mapInPandas(reduce_rows, "block long, r array<double>")
    for groups in _GROUPS:
        blocks = blocks.groupBy(F.pmod("block", F.lit(groups)).alias("group")).applyInPandas(reduce_triangles, "block long, r array<double>")
    last = sorted((b["block"], b["r"]) for b in blocks.collect())
    return Whitening.of_triangle(_triangle(np.array([r for _, r in last]).reshape(-1, len(sums))), n, sums, components)


def whitened(model: Whitening, vector: str | Column = "vector") -> Column:
    """The components of each vector, as an array; all vectors must be usable and as long as those learned from."""
    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.whiten(np.stack(vectors)))) if len(vectors) else pd.Series([], dtype=object)

    return project(vector)


def identity_error(rows: DataFrame, components: int, column: str = "whitened") -> float:
    """The greatest difference between the covariance of whitened rows and the identity; 0 without rows."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    entries = [F.get(F.col(column), F.lit(k)) for k in range(components)]
    found = rows.agg(*[F.covar_pop(entries[i], entries[j]) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=0.0)

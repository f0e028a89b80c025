"""Banding, one-hot decoding and row-wise flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, edges, labels, closed: str = "left", open_ends: bool = True) -> Column:
    """Label ranges between ``edges``.

    ``closed='left'`` gives ``[e_i, e_{i+1})`` and ``closed='right'`` gives
    ``(e_i, e_{i+1}]``.  With ``open_ends`` the first label covers everything
    below ``edges[1]`` and the last everything from the last edge on, so
    ``labels`` has ``len(edges) - 1`` entries either way; NULL input and
    values outside a closed range get NULL.
    """
    v = _col(c)
    expr = None
    n = len(labels)
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        if closed == "left":
            cond_lo = (v >= lo) if (lo is not None) else F.lit(True)
            cond_hi = (v < hi) if (hi is not None) else F.lit(True)
        else:
            cond_lo = (v > lo) if (lo is not None) else F.lit(True)
            cond_hi = (v <= hi) if (hi is not None) else F.lit(True)
        if open_ends and i == 0 and lo is None:
            cond_lo = F.lit(True)
        if open_ends and i == n - 1 and hi is None:
            cond_hi = F.lit(True)
        cond = v.isNotNull() & cond_lo & cond_hi
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def stat_bands(c, q1: float, mean: float, q3: float, labels=("top", "above_mean", "below_mean", "bottom")) -> Column:
    """Four bands tested in order: >= q3, >= mean, >= q1, the rest."""
    v = _col(c)
    return (
        F.when(v >= q3, labels[0])
        .when(v >= mean, labels[1])
        .when(v >= q1, labels[2])
        .when(v.isNotNull(), labels[3])
    )


def argmax_column(cols, names=None) -> Column:
    """Name of the largest of ``cols`` in each row; the first wins ties."""
    names = names or list(cols)
    arr = F.array(*[F.col(c) for c in cols])
    pos = F.array_position(arr, F.array_max(arr))
    return F.when(pos > 0, F.element_at(F.array(*[F.lit(n) for n in names]), pos.cast("int")))


def inactivity_label(cols) -> Column:
    """1 when every listed usage column is zero (NULL counts as zero), else 0."""
    return F.forall(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]), lambda x: x == 0).cast(
        "int"
    )

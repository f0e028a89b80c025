"""Exact nearest neighbours and distance sums by a blocked distance join.

Query and reference rows are hashed into blocks of a bounded number of rows,
and each block is packed into one row.  Every query block then meets every
reference block in a cross join; NumPy computes the distances of a block pair
and emits only the ``k`` nearest references per query (or per-cluster distance
sums), never all pairs.  A per-query window over at most ``k x blocks``
candidates then picks the final neighbours.  Each block is shuffled once and
read by its pairs from there, so disk grows with the rows and memory per task
stays fixed; total work is that of an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 4000


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _packed(rows: DataFrame, key: str, rows_per_block: int, name: str) -> DataFrame:
    """One row per block, each in a partition of its own, with the block's rows as an Arrow stream in the column ``name``."""
    blocks = _blocks(rows.count(), rows_per_block)

    def pack(table: pa.Table) -> pa.Table:
        rest, sink = table.drop_columns(["block"]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rest.schema) as stream:
            stream.write_table(rest)
        return pa.table({"block": table["block"][:1], name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    packed = rows.withColumn("block", block).repartition(blocks, "block").groupBy("block").applyInArrow(pack, f"block int, {name} binary")
    # Dealt out once more, a block is read by all its pairs as it is, not packed for each of them.
    return packed.repartitionById(blocks, F.col("block")).select(name)


def _block_pairs(
    queries: DataFrame, refs: DataFrame, rows_per_block: int, measure: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """What ``measure`` finds for each pair of a query block (by ``qid``) and a reference block (by ``rid``)."""

    def unpacked(block: bytes) -> pd.DataFrame:
        return pa.ipc.open_stream(block).read_pandas()

    def measured(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in pairs:
            for q, r in zip(some["q"], some["r"], strict=True):
                yield measure(unpacked(q), unpacked(r))

    # Without the hint, a side that looks small would be broadcast by way of the driver.
    refs = _packed(refs, "rid", rows_per_block, "r").hint("shuffle_replicate_nl")
    return _packed(queries, "qid", rows_per_block, "q").crossJoin(refs).mapInPandas(measured, schema)


def _stack(series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _sqdist(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    d = (q * q).sum(1)[:, None] + (r * r).sum(1)[None, :] - 2.0 * q @ r.T
    return np.maximum(d, 0.0)


def nearest_neighbors(
    queries: DataFrame,
    refs: DataFrame,
    k: int,
    q_id: str = "id",
    r_id: str = "id",
    vec: str = "vec",
    r_extra: str | None = None,
    exclude_self: bool = False,
    group_col: str | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """The ``k`` nearest references (Euclidean) of every query, ties by smaller reference id.

    ``vec`` holds an array of doubles on both sides.  ``exclude_self`` skips
    a reference with the query's own id.  ``group_col`` (present on both
    sides) skips references of the query's own group, as when looking for
    the nearest point of another component.  ``r_extra`` carries one
    reference column (such as a label) into the result.

    Returns ``qid, rid, distance, rank[, r_extra]`` with rank 1..k per query.
    """
    grp = [group_col] if group_col else []
    q = queries.select(
        F.col(q_id).cast("long").alias("qid"),
        F.col(vec).cast("array<double>").alias("v"),
        *[F.col(g).cast("long").alias("g") for g in grp],
    )
    r = refs.select(
        F.col(r_id).cast("long").alias("rid"),
        F.col(vec).cast("array<double>").alias("v"),
        *[F.col(g).cast("long").alias("g") for g in grp],
        *[F.col(e).alias("x") for e in ([r_extra] if r_extra else [])],
    )
    extra_type = refs.schema[r_extra].dataType.simpleString() if r_extra else None
    schema = "qid long, rid long, distance double" + (f", x {extra_type}" if r_extra else "")

    def block(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        qv, rv = _stack(qpdf["v"]), _stack(rpdf["v"])
        qids, rids = qpdf["qid"].to_numpy(), rpdf["rid"].to_numpy()
        cols = ["qid", "rid", "distance"] + (["x"] if r_extra else [])
        frames = []
        step = max(1, 2_000_000 // max(1, len(rpdf)))
        for s in range(0, len(qpdf), step):
            d = _sqdist(qv[s : s + step], rv)
            if exclude_self:
                d[qids[s : s + step, None] == rids[None, :]] = np.inf
            if group_col:
                d[qpdf["g"].to_numpy()[s : s + step, None] == rpdf["g"].to_numpy()[None, :]] = np.inf
            d[np.isnan(d)] = np.inf
            # The k-th smallest distance of a query bounds its candidates; ties go to the smaller reference id.
            kth = np.partition(d, min(k, d.shape[1]) - 1, axis=1)[:, min(k, d.shape[1]) - 1]
            row, col = np.nonzero((d <= kth[:, None]) & np.isfinite(d))
            order = np.lexsort((rids[col], d[row, col], row))
            row, col = row[order], col[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, col = row[first], col[first]
            part = {"qid": qids[s + row], "rid": rids[col], "distance": np.sqrt(d[row, col])}
            if r_extra:
                part["x"] = rpdf["x"].to_numpy()[col]
            frames.append(pd.DataFrame(part, columns=cols))
        return pd.concat(frames, ignore_index=True)

    cand = _block_pairs(q, r, rows_per_block, block, schema)
    w = Window.partitionBy("qid").orderBy(F.col("distance"), F.col("rid"))
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.withColumnRenamed("x", r_extra) if r_extra else top


def distance_sums_by_cluster(
    points: DataFrame,
    refs: DataFrame,
    cluster_cols,
    id_col: str = "id",
    vec: str = "vec",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """For each point and each clustering in ``cluster_cols``: sum and count of distances to every
    reference row of each cluster (the point itself excluded).

    Returns ``id, clustering, cluster, dist_sum, n``; the blocks emit one row
    per (point, clustering, cluster), never one per pair.
    """
    cluster_cols = list(cluster_cols)
    q = points.select(F.col(id_col).cast("long").alias("qid"), F.col(vec).cast("array<double>").alias("v"))
    r = refs.select(
        F.col(id_col).cast("long").alias("rid"),
        F.col(vec).cast("array<double>").alias("v"),
        F.array(*[F.col(c).cast("int") for c in cluster_cols]).alias("c"),
    )
    names = list(cluster_cols)

    def block(qpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["qid", "number", "cluster", "dist_sum", "n"]
        qids, rids = qpdf["qid"].to_numpy(), rpdf["rid"].to_numpy()
        d = np.sqrt(_sqdist(_stack(qpdf["v"]), _stack(rpdf["v"])))
        same = qids[:, None] == rids[None, :]
        d[same] = 0.0
        counted = (~same).astype(float)
        labels = np.stack([np.asarray(c, dtype=np.int64) for c in rpdf["c"]])
        frames = []
        for number in range(labels.shape[1]):
            clusters, place = np.unique(labels[:, number], return_inverse=True)
            member = (place[:, None] == np.arange(len(clusters))).astype(float)
            found = {
                "qid": np.repeat(qids, len(clusters)),
                "number": number,
                "cluster": np.tile(clusters, len(qids)),
                "dist_sum": (d @ member).ravel(),
                "n": (counted @ member).ravel().astype(np.int64),
            }
            frames.append(pd.DataFrame(found, columns=cols))
        return pd.concat(frames, ignore_index=True)

    schema = "qid long, number int, cluster int, dist_sum double, n long"
    parts = _block_pairs(q, r, rows_per_block, block, schema)
    sums = parts.groupBy("qid", "number", "cluster").agg(F.sum("dist_sum").alias("dist_sum"), F.sum("n").alias("n"))
    clustering = F.element_at(F.array(*[F.lit(name) for name in cluster_cols]), F.col("number") + 1)
    return sums.select(F.col("qid").alias(id_col), clustering.alias("clustering"), "cluster", "dist_sum", "n")

"""Near-duplicate embeddings through spherical-cap filters.

A filter is a direction; it holds the vectors that point closely enough that way. The directions
form a product code: after a random rotation a vector is cut in two halves, and each half has
its own short list of random directions. All filters near a vector follow from the two lists,
without a look at every pair. Vectors that point the same way share filters, and only vectors
that share one are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..operators.components import connected_components

# A vector visits the filters whose cosine is at most this much below that of its nearest one.
# Of pairs with a cosine of exactly 0.95 about one in two thousand is missed; above 0.97, none
# was in ten thousand tries.
REACH = 0.155
# Filters are added until one is nearest to about this many distinct vectors.
VECTORS_PER_FILTER = 50
# Vectors compared with each other in one step.
HOME_BLOCK, GUEST_BLOCK = 1_000, 5_000


class ProductCode:
    """Filter directions for vectors of ``size`` dimensions: ``words`` for each half."""

    def __init__(self, size: int, words: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        self.cut = (size + 1) // 2
        halves = [rng.normal(size=(words, self.cut)), rng.normal(size=(words, max(size - self.cut, 1)))]
        self.words = [h / np.linalg.norm(h, axis=1, keepdims=True) for h in halves]

    def near(self, unit: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For unit vectors: rows and filters in reach, and the nearest filter of each row."""
        turned = unit @ self.rotation
        a = turned[:, : self.cut] @ self.words[0].T / math.sqrt(2)
        rest = turned[:, self.cut :] if turned.shape[1] > self.cut else np.zeros((len(unit), 1))
        b = rest @ self.words[1].T / math.sqrt(2)
        least = a.max(1) + b.max(1) - reach
        # Only words of the first half that can still exceed the bound are combined.
        row, first = np.nonzero(a + b.max(1)[:, None] >= least[:, None])
        entry, second = np.nonzero(a[row, first][:, None] + b[row] >= least[row][:, None])
        size = len(self.words[1])
        return row[entry], first[entry] * size + second, a.argmax(1) * size + b.argmax(1)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares in range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """Links between the guests and the home vectors of one filter.

    Instead of pairs, each guest gets the number of its links, and every linked vector a root
    that all vectors connected within this filter share.
    """
    home = rows.column("home").to_numpy(zero_copy_only=False).astype(bool)
    node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    unit = _unit(pa.concat_arrays(rows.column("vector").chunks))
    linked = unit[~home] @ unit[home].T >= least
    guests, homes = node[~home], node[home]
    linked &= guests[:, None] != homes[None, :]
    links = linked @ copies[home]
    guest, host = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(guest, host)]
    root = np.arange(len(host))
    while len(host):
        reached = np.where(linked, root[None, :], len(host)).min(1)
        after = np.minimum(root, np.where(linked, reached[:, None], len(host)).min(0))
        if np.array_equal(after, root):
            break
        root = after
    top = homes[host]
    return pa.table({
        "node": np.concatenate([guests[guest], top]).astype(np.int64),
        "links": np.concatenate([links[guest], np.zeros(len(host))]).astype(np.int64),
        "root": np.concatenate([top[reached], top[root]]).astype(np.int64) if len(host) else np.zeros(0, np.int64),
    })


def embedding_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.95,
) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least_cosine`` in double precision.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is that smallest id).
    Vectors that are null, zero, or hold null or non-finite components link with nothing; vectors
    of different lengths do not link with each other. Equal vectors are compared once, however
    many there are. An empty table gives an empty result.
    """
    number = F.col(vector_col).cast("array<double>")
    usable = F.expr("exists(v, x -> x <> 0) AND forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    rows = vectors.select(F.col(id_col).alias("id"), number.alias("v")).select(
        "id", F.when(F.coalesce(usable, F.lit(False)), F.col("v")).alias("vector")
    )
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = materialize(
        rows.where("node is not null").groupBy("node")
        .agg(F.first("vector").alias("vector"), F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    words = max(16, math.ceil(math.sqrt(nodes.count() / VECTORS_PER_FILTER)))

    def filters(batches):
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            vector = batch.column("vector")
            size = np.diff(vector.offsets.to_numpy())
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                code = codes.setdefault(int(n), ProductCode(int(n), words))
                for lo in range(0, len(at), 500):
                    part = batch.take(pa.array(at[lo : lo + 500]))
                    row, near, nearest = code.near(_unit(part.column("vector")), REACH)
                    row = np.concatenate([np.arange(part.num_rows), row])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(row), n), pa.int32()), pa.array(np.concatenate([nearest, near])),
                        pa.array(np.arange(len(row)) < part.num_rows),
                        *[part.column(c).take(pa.array(row)) for c in ("node", "copies", "vector")],
                    ], names=["size", "filter", "home", "node", "copies", "vector"])

    places = nodes.select("node", "copies", "vector").mapInArrow(
        filters, "size int, filter bigint, home boolean, node bigint, copies bigint, vector array<double>"
    )
    # A full filter is cut into blocks of home vectors and blocks of guests that all meet.
    key = ["size", "filter"]
    blocks = places.groupBy(*key).agg(
        F.ceil(F.count_if("home") / HOME_BLOCK).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("home")) / GUEST_BLOCK).cast("int").alias("guests"),
    ).where("homes > 0 AND guests > 0")
    dealt = places.join(blocks, key).select(
        *key, "home", "node", "copies", "vector",
        F.when(F.col("home"), F.array(F.pmod("node", "homes").cast("int"))).otherwise(F.expr("sequence(0, homes - 1)")).alias("hs"),
        F.when(F.col("home"), F.expr("sequence(0, guests - 1)"))
        .otherwise(F.array(F.pmod("node", "guests").cast("int"))).alias("gs"),
    )
    cells = dealt.select("*", F.explode("hs").alias("h")).select("*", F.explode("gs").alias("g"))
    found = materialize(
        cells.groupBy(*key, "h", "g").applyInArrow(
            lambda part: _compare(part, least_cosine), "node bigint, links bigint, root bigint"
        ).groupBy("node", "root").agg(F.sum("links").alias("links"))
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = connected_components(found.select("node", "root"))
    grouped = (
        nodes.select("node", "first_id", "copies").join(counts, "node", "left").join(member, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), (own == F.col("id")).alias("kept"),
    )

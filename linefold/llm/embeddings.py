"""Near-duplicate embeddings: int8 tile products, then exact cosines where needed."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.components import smallest_reachable
from linefold.llm.tables import shuffle_partitions
from linefold.operators.components import connected_components
from linefold.workspace import load_table, written

#: Integer products of this many int8 pairs stay exact in single precision.
EXACT_WIDTH = 1024
RECOMPUTE_ROWS = 50_000
#: Vectors on each side of one product.
BLOCK_ROWS = 1024


class Tile:
    """Vectors with their int8 form, its scales and the size of what it leaves out."""

    def __init__(self, values: np.ndarray):
        _, exponent = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values, -exponent)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))
        unit = self.values / self.norms[:, None]
        self.scales = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scales[:, None])
        rest = unit - whole * self.scales[:, None]
        self.errors = np.sqrt(np.einsum("ij,ij->i", rest, rest))
        self.int8 = whole.astype(np.int8)


def linked_pairs(x: Tile, y: Tile, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs whose cosine is at least ``threshold``.

    With u = q + e for unit vectors, u.v differs from the product of the
    quantised parts by at most |e_u| * (1 + |e_v|) + |e_v|. Only pairs that
    this leaves possible are computed again in double precision.
    """
    product = np.zeros((len(x.int8), len(y.int8)))
    for k in range(0, x.int8.shape[1], EXACT_WIDTH):
        product += x.int8[:, k : k + EXACT_WIDTH].astype(np.float32) @ y.int8[:, k : k + EXACT_WIDTH].astype(np.float32).T
    product *= x.scales[:, None]
    product *= y.scales
    product += x.errors[:, None] * (1 + y.errors) + y.errors
    i, j = np.nonzero(product >= threshold - 1e-9)
    if same:
        i, j = i[i < j], j[i < j]
    keep = np.zeros(len(i), bool)
    for k in range(0, len(i), RECOMPUTE_ROWS):
        a, b = i[k : k + RECOMPUTE_ROWS], j[k : k + RECOMPUTE_ROWS]
        exact = np.einsum("ij,ij->i", x.values[a], y.values[b]) / (x.norms[a] * y.norms[b])
        keep[k : k + RECOMPUTE_ROWS] = exact >= threshold
    return i[keep], j[keep]


def blocks(values: np.ndarray, offset: int = 0) -> list[tuple[int, Tile]]:
    """Vectors in blocks whose products stay small, each with the number of its first row."""
    return [(offset + k, Tile(values[k : k + BLOCK_ROWS])) for k in range(0, len(values), BLOCK_ROWS)]


def _tile_links(threshold: float):
    def vectors(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.values.field("id").to_numpy(zero_copy_only=False)
        lists = rows.values.field("vector")
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return ids, values.reshape(len(ids), -1)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same = batch.column("t1")[row].as_py() == batch.column("t2")[row].as_py()
                ids, values = vectors(batch.column("rows1")[row])
                x = y = blocks(values)
                if not same:
                    more, values = vectors(batch.column("rows2")[row])
                    y, ids = blocks(values, len(ids)), np.concatenate([ids, more])
                order = np.argsort(ids)
                place = np.empty_like(order)
                place[order] = every = np.arange(len(ids))
                counts, roots = np.zeros(len(ids), np.int64), every
                for (a, left), (b, right) in itertools.product(x, y):
                    if same and a > b:
                        continue
                    i, j = linked_pairs(left, right, threshold, same and a == b)
                    if len(i):
                        i, j = place[i + a], place[j + b]
                        counts += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                        roots = smallest_reachable(len(ids), np.concatenate([every, i]), np.concatenate([roots, j]))
                ids, hit = ids[order], counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(counts[hit]), pa.array(ids[roots[hit]])], ["id", "links", "root"]
                )

    return links


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, group_col: str, threshold: float = 0.98, tile_rows: int = 4096
) -> DataFrame:
    """Links between vectors of the same group whose cosine is at least ``threshold``.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether that is the row itself). All vectors of a
    group are compared, tile by tile: a group is dealt by id into tiles of
    about ``tile_rows`` vectors, and each pair of tiles is a key of its own, so a
    large group spreads over all tasks. A vector moves once for each tile of its
    group. A tile pair returns counts and a spanning set of links, never all pairs.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows with a null group or id, link with nothing. Vectors of different
    lengths don't link. Rows that repeat an id count as one vector, the
    smallest, and each gets its result.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("grp")
    )
    usable = rows.where(
        "id is not null and grp is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usable = usable.groupBy("id").agg(F.min(F.struct("grp", "vector")).alias("v")).select("id", "v.*")
    usable = usable.withColumn("width", F.size("vector"))
    sizes = usable.groupBy("grp", "width").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (
        usable.join(sizes, ["grp", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
        .groupBy("grp", "width", "tiles", "tile")
        .agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    )
    tiles = written(tiles, "vector-tiles")
    keys = ["grp", "width", "t1", "t2"]
    met = tiles.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    first = met.where("tile <= other").select("grp", "width", F.col("tile").alias("t1"), F.col("other").alias("t2"), F.col("rows").alias("rows1"))
    second = met.where("tile > other").select("grp", "width", F.col("other").alias("t1"), F.col("tile").alias("t2"), F.col("rows").alias("rows2"))
    tasks = shuffle_partitions(tiles)
    pairs = first.repartition(tasks, *keys).join(second.repartition(tasks, *keys), keys, "left").where("t1 = t2 or rows2 is not null")
    found = written(
        pairs.select("t1", "t2", "rows1", "rows2").mapInArrow(_tile_links(threshold), "id bigint, links bigint, root bigint"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (
        rows.select("id")
        .join(found.groupBy("id").agg(F.sum("links").alias("n_links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("id")))
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links and kept rows over the whole ``embeddings`` table."""
    found = near_duplicate_vectors(load_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.withColumnRenamed("id", "vec_id")

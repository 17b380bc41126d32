"""Near-duplicate vectors by cosine, with randomly rotated binary codes as a first test.

Vectors are dealt into cells around pivots; each is compared with the vectors at home in the
cells nearest to it.  Within a cell a vector is known by the signs of its rotated components
and one stored factor, the inner product of the vector and its code.  From these follows an
unbiased estimate of any inner product with an error bound.  Only pairs whose upper bound
reaches the threshold are computed again from the vectors themselves, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.graph import connected_components
from inboxlens.sources.storage import materialize, new_run_path

MAX_PIVOTS = 4096


def unit_rows(vectors) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # keeps squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotation(size: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def estimate(signs: np.ndarray, factors: np.ndarray, rotated: np.ndarray, sigmas: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded rows with ``rotated`` ones, and their error bounds.

    ``signs`` are the codes as +-1, ``factors`` the inner products of the rows with their
    scaled codes.  The error of the estimate has a standard deviation of
    ``sqrt((1 - f^2) / f^2 / (size - 1))`` at most; the bound is ``sigmas`` of them.
    """
    size = signs.shape[1]
    guess = (signs @ rotated.T) / np.sqrt(size) / factors[:, None]
    bound = sigmas * np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(size - 1, 1))
    return guess, bound[:, None]


def apart(rows: np.ndarray, cosine: float) -> np.ndarray:
    """The unit rows without those that have ``cosine`` or more with one kept before them."""
    nearest, kept = np.full(len(rows), -2.0), []
    for k in range(len(rows)):
        if nearest[k] < cosine:
            kept.append(k)
            nearest = np.maximum(nearest, rows @ rows[k])
    return rows[kept]


def _dealt(pivots, probes: int):
    """Each vector with its own cell and the cells it visits, all of them for vectors of its size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, alike in batch.groupby(batch["embedding"].map(len)):
                if size not in pivots.value:  # the only vector of its size
                    continue
                first, own = pivots.value[size]
                for at in range(0, len(alike), 2048):
                    rows = alike.iloc[at : at + 2048]
                    near = unit_rows(rows["embedding"]).astype(np.float32) @ own.T
                    count = min(probes, near.shape[1])
                    visits = (first + np.argpartition(-near, count - 1, 1)[:, :count]).astype(np.int32)
                    home = (first + near.argmax(1)).astype(np.int32)
                    yield rows.assign(home=home, visits=list(visits))

    return run


def _spanning(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the smallest row it reaches by links ``a[i] - b[i]``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(threshold: float, sigmas: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        home = group[group["resident"]].sort_values("vec_id")
        guest = group[~group["resident"]].sort_values("vec_id")
        if home.empty or guest.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "root": []})
        x, y = unit_rows(home["embedding"]), unit_rows(guest["embedding"])
        turn = rotation(x.shape[1])
        rotated = x @ turn
        signs = np.where(rotated >= 0, np.float32(1), np.float32(-1))
        factors = np.abs(rotated).sum(1) / np.sqrt(x.shape[1])
        guess, bound = estimate(signs, factors.astype(np.float32), (y @ turn).astype(np.float32), sigmas)
        i, j = np.nonzero(guess + bound >= threshold)
        sure = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], y[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.empty(0)])
        i, j = i[sure >= threshold], j[sure >= threshold]
        ids_x, ids_y = home["vec_id"].to_numpy(), guest["vec_id"].to_numpy()
        # A pair may meet in both home cells; it counts in the lower one, and once within a cell.
        homes_x, homes_y = home["home"].to_numpy()[i], guest["home"].to_numpy()[j]
        meets_again = (np.stack(home["visits"].to_list())[i] == homes_y[:, None]).any(1)
        once = np.where(homes_x == homes_y, ids_x[i] < ids_y[j], ~meets_again | (homes_x < homes_y))
        i, j = i[once], j[once]
        ids = np.concatenate([ids_x, ids_y])
        unique, place = np.unique(ids, return_inverse=True)
        a, b = place[i], place[len(ids_x) + j]
        copies = np.zeros(len(unique), np.int64)
        copies[place] = np.concatenate([home["copies"], guest["copies"]])
        links = np.zeros(len(unique), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found = links > 0
        return pd.DataFrame({"vec_id": unique, "links": links, "root": unique[_spanning(a, b, len(unique))]})[found]

    return run


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, probes: int = 12, block: int = 256, sigmas: float = 4.0
) -> DataFrame:
    """Links vectors with a cosine of ``threshold`` or more, and groups them.

    Uses ``vec_id`` and ``embedding`` of ``vectors``.  Returns one row per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links) and ``kept`` (whether that is the row itself).

    No pair below the threshold is linked.  A pair above it is found if one of the two is at
    home in one of the ``probes`` cells nearest to the other.  Equal vectors are compared as
    one and always linked.  A vector that is null, empty, zero or holds null or non-finite
    components links with nothing, and vectors link only with others of their own size.  A row
    without ``vec_id`` comes back unlinked, with a null component.

    The pivots for each size of vector are a sample of about 4096 vectors at most, and about the
    square root of their number, without those that lie close to another one.  Cells are compared in blocks of ``block`` vectors, so a crowded cell is many tasks.
    """
    spark = vectors.sparkSession
    folder = new_run_path(spark, "vector-links")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = (
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    good = rows.where(F.col("vec_id").isNotNull() & sound)
    alone = lambda df: df.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, f"{folder}/distinct")

    sized = distinct.select("embedding", F.size("embedding").alias("size"), F.xxhash64("vec_id").alias("h"))
    sizes = sized.groupBy("size").agg(F.count("*").alias("n"), F.min("h").alias("first")).where("n > 1")
    lot = F.pmod("h", F.lit(1_000_003)) / 1_000_003
    wanted = F.least(F.lit(MAX_PIVOTS), F.sqrt("n"))
    sample = (
        sized.join(F.broadcast(sizes), "size").where((F.col("h") == F.col("first")) | (lot * F.col("n") < wanted))
        .select("embedding", "size", "h").toPandas().sort_values("h")
    )
    # Vectors linked with the same one are at most twice the threshold's angle apart.  One pivot
    # for all of them keeps a large group in one cell, where each member meets all others.
    cells, count = {}, 0
    for size, some in sample.groupby("size"):
        thinned = apart(unit_rows(some["embedding"]), 2 * threshold**2 - 1)
        cells[size] = count, thinned.astype(np.float32)
        count += len(thinned)
    pivots = spark.sparkContext.broadcast(cells)
    dealt = materialize(
        distinct.mapInPandas(_dealt(pivots, probes), "embedding array<double>, vec_id long, copies long, home int, visits array<int>"),
        f"{folder}/dealt",
    )
    residents = dealt.groupBy("home").count().select(F.col("home").alias("cell"), F.ceil(F.col("count") / block).cast("int").alias("home_blocks"))
    guests = dealt.select(F.explode("visits").alias("cell")).groupBy("cell").count().select("cell", F.ceil(F.col("count") / block).cast("int").alias("guest_blocks"))
    sizes = F.broadcast(residents.join(guests, "cell"))  # a row per pivot at most
    mine = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["cell", "p", "q", "resident", "vec_id", "copies", "home", "visits", "embedding"]
    at_home = (
        dealt.withColumn("cell", F.col("home")).join(sizes, "cell")
        .withColumn("p", mine("home_blocks")).withColumn("q", each("guest_blocks")).withColumn("resident", F.lit(True))
    )
    visiting = (
        dealt.withColumn("cell", F.explode("visits")).join(sizes, "cell")
        .withColumn("q", mine("guest_blocks")).withColumn("p", each("home_blocks")).withColumn("resident", F.lit(False))
    )
    found = materialize(
        at_home.select(columns).union(visiting.select(columns)).groupBy("cell", "p", "q")
        .applyInPandas(_links(threshold, sigmas), "vec_id long, links long, root long"),
        f"{folder}/found",
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), folder)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = good.join(classes, "embedding").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    rest = rows.where(~F.coalesce(F.col("vec_id").isNotNull() & sound, F.lit(False)))
    return linked.union(alone(rest))

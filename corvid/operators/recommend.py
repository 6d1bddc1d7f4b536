"""Collaborative filtering on (user_id, item_id, rating) rows.

Observed cells are rows; the dense item x user matrix never exists.  Factor
fitting alternates exact ridge solves (ALS): the normal equations of every
user (then every item) are summed by a grouped aggregate (partial sums per
task, so a very popular item is no hot spot) and solved in batches on the
executors.  Scoring keeps each user's top k inside the task that scores them, which
reads the items block by block, so no (user, item) pair is ever a row.
"""

from __future__ import annotations

import posixpath
import warnings
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.functions.blocks import column_to_numpy
from corvid.functions.joins import bounded_broadcast
from corvid.session import checkpoint_root, checkpointed, scratch_path, ship_package

# Items that are stored, read and scored together.
ITEM_BLOCK = 4096
# Scores (user x item) that a task holds at once: 8 MB.
SCORES_AT_ONCE = 1_000_000
# Sweeps of a factor fit between two checkpoints.
SWEEPS_PER_CUT = 3
# Ratings of which a task holds the products of factors at once.
RATINGS_AT_ONCE = 100_000
# Items whose normal equations are added up and solved together.
ITEMS_SOLVED = 256
# Item factors up to this size are copied to every executor.
BROADCAST_BYTES = 64 << 20


def _latest_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    known = bounded_broadcast(items.select("item_id").distinct())
    rated = ratings.where(F.col("rating").between(1.0, 5.0)).join(known, "item_id", "left_semi")
    best = rated.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("w"))
    return best.select("user_id", "item_id", "w.rating", "w.rated_at")


def observed_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Ratings 1..5 of known items; per (user, item) the latest, ties to the larger rating."""
    return _latest_ratings(ratings, items).drop("rated_at")


def split_latest(ratings: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held out) observed ratings (user_id, item_id, rating).

    Held out is the latest rating of every user with at least two, of equal times that of
    the larger item_id.
    """
    observed = checkpointed(_latest_ratings(ratings, items), cache=False)
    last = observed.groupBy("user_id").agg(F.max(F.struct("rated_at", "item_id", "rating")).alias("w"), F.count("*").alias("n"))
    held_out = checkpointed(last.where("n > 1").select("user_id", "w.item_id", "w.rating"), cache=False)
    # Joined by user and item, so that one user's many ratings are spread.  Means and factors
    # read the training ratings again and again, so the join is made once.
    train = observed.drop("rated_at").join(held_out, ["user_id", "item_id"], "left_anti")
    return checkpointed(train, cache=False), held_out


def item_means(observed: DataFrame) -> DataFrame:
    return observed.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))


def center(observed: DataFrame) -> DataFrame:
    """Each observed rating with its item's mean and the centred value."""
    means = bounded_broadcast(item_means(observed))
    return observed.join(means, "item_id").select(
        "user_id", "item_id", "rating", "item_mean", (F.col("rating") - F.col("item_mean")).alias("centered"))


def formula_factors(id_col: Column, rank: int, kind: str) -> Column:
    """Fixed test factors: items sin(i + k)/4, users cos((u mod 1000) + k)/4, k = 1..rank."""
    if kind == "item":
        return F.array(*[F.sin(id_col + F.lit(k)) / 4 for k in range(1, rank + 1)])
    return F.array(*[F.cos(F.pmod(id_col, F.lit(1000)) + F.lit(k)) / 4 for k in range(1, rank + 1)])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def cost_gradient(observed: DataFrame, item_f: DataFrame, user_f: DataFrame, lam: float, rank: int,
                  value: str = "rating"):
    """Half summed squared error on observed cells plus lam/2 on all factors, and gradients.

    ``item_f`` / ``user_f``: (item_id | user_id, factors).  Returns
    (cost, item gradients, user gradients); items without ratings get only the
    penalty term.
    """
    cells = observed.join(item_f.withColumnRenamed("factors", "x"), "item_id") \
        .join(user_f.withColumnRenamed("factors", "t"), "user_id") \
        .select("user_id", "item_id", "x", "t", (_dot(F.col("x"), F.col("t")) - F.col(value)).alias("e"))
    sse = cells.agg(F.sum(F.col("e") * F.col("e"))).first()[0] or 0.0
    def squares(df: DataFrame) -> float:
        return df.agg(F.sum(_dot(F.col("factors"), F.col("factors")))).first()[0] or 0.0

    cost = 0.5 * sse + lam / 2.0 * (squares(item_f) + squares(user_f))

    def grads(key: str, other: str, own: DataFrame) -> DataFrame:
        sums = cells.groupBy(key).agg(*[F.sum(F.col("e") * F.get(F.col(other), k)).alias(f"g{k}") for k in range(rank)])
        g = own.join(sums, key, "left").select(key, F.array(*[
            F.coalesce(F.col(f"g{k}"), F.lit(0.0)) + F.lit(lam) * F.get(F.col("factors"), k)
            for k in range(rank)]).alias("gradient"))
        return g

    return cost, grads("item_id", "t", item_f), grads("user_id", "x", user_f)


def _normal_sums(cells: DataFrame, key: str, fcol: str, value: str, rank: int) -> DataFrame:
    f = F.col(fcol)
    exprs = [F.sum(F.get(f, i) * F.get(f, j)).alias(f"a{i}_{j}") for i in range(rank) for j in range(i, rank)]
    exprs += [F.sum(F.get(f, i) * F.col(value)).alias(f"b{i}") for i in range(rank)]
    return cells.groupBy(key).agg(*exprs)


def _solve_batches(sums: DataFrame, key: str, lam: float, rank: int) -> DataFrame:
    """(key, factors, gain): the ridge solution, and by how much it lowers twice the cost of zero factors."""
    ship_package(sums.sparkSession)
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    cols = [key] + [f"a{i}_{j}" for i, j in pairs] + [f"b{i}" for i in range(rank)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b.num_rows
            if n == 0:
                continue
            a = np.zeros((n, rank, rank))
            for c, (i, j) in enumerate(pairs):
                v = column_to_numpy(b.column(1 + c))
                a[:, i, j] = v
                a[:, j, i] = v
            a += lam * np.eye(rank)
            rhs = np.stack([column_to_numpy(b.column(1 + len(pairs) + i)) for i in range(rank)], axis=1)
            sol = np.linalg.solve(a, rhs[:, :, None])[:, :, 0]
            offsets = pa.array(np.arange(0, n * rank + 1, rank, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.ListArray.from_arrays(offsets, pa.array(sol.ravel(), pa.float64())),
                 pa.array((rhs * sol).sum(axis=1))],
                names=[key, "factors", "gain"])

    return sums.select(*cols).mapInArrow(run, f"{key} long, factors array<double>, gain double")


def _hash_normal(id_col: Column, rank: int, seed: int) -> Column:
    """Approximately standard-normal start values from a seeded hash (Irwin-Hall of 12
    uniforms), reproducible whatever the partitioning."""
    def uniform(k, j):
        h = F.xxhash64(F.lit(seed), id_col, F.lit(k), F.lit(j))
        return (F.pmod(h, F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)

    vals = []
    for k in range(rank):
        s = uniform(k, 0)
        for j in range(1, 12):
            s = s + uniform(k, j)
        vals.append(s - 6.0)
    return F.array(*vals)


def _products(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The inner products of the columns of each group of ``rows``; groups of equal size are multiplied at once."""
    found, order, ends = np.empty((len(sizes), rows.shape[1], rows.shape[1])), np.argsort(sizes, kind="stable"), np.cumsum(sizes)
    kinds, first = np.unique(sizes[order], return_index=True)
    for size, some in zip(kinds, np.split(order, first[1:])):
        group = rows[(ends[some] - size)[:, None] + np.arange(size)]
        found[some] = group.transpose(0, 2, 1) @ group
    return found


def _solved_users(places: pa.Array, values: pa.Array, factors: np.ndarray, lam: float) -> Iterator[tuple]:
    """(slice of users, their factors, items and values of their ratings, number of ratings each), some users at a time."""
    sizes = places.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    places, values = places.flatten().to_numpy(), values.flatten().to_numpy()
    ends, rank, first = np.concatenate(([0], np.cumsum(sizes))), factors.shape[1], 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + RATINGS_AT_ONCE, side="right")) - 1)
        cells = slice(ends[first], ends[last])
        v = values[cells]
        sums = _products(np.concatenate((factors[places[cells]], v[:, None]), axis=1), sizes[first:last])
        solved = np.linalg.solve(sums[:, :rank, :rank] + lam * np.eye(rank), sums[:, :rank, rank:])[:, :, 0]
        yield slice(first, last), solved, places[cells], v, sizes[first:last]
        first = last


def _solved_items(lists: DataFrame, factors: np.ndarray, lam: float) -> tuple[np.ndarray, float, float]:
    """One sweep from the items' ``factors``: (new factors, gain, sum of the users' squared factors).

    A task solves its users, adds them to the items' normal equations at once, and forgets
    them.  The sums of a block of items then meet in one task, which solves those items, so
    that only factors reach the driver.
    """
    ship_package(lists.sparkSession)
    n, rank = factors.shape
    upper = np.triu_indices(rank)
    width, tasks = len(upper[0]) + rank, lists.sparkSession.sparkContext.defaultParallelism

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, penalty = np.zeros((width, n)), 0.0
        for batch in batches:
            for _, solved, items, v, sizes in _solved_users(batch.column(0), batch.column(1), factors, lam):
                penalty += float((solved * solved).sum())
                t = np.repeat(solved.T, sizes, axis=1)
                for row, column in enumerate([*(t[i] * t[j] for i, j in zip(*upper)), *(t[i] * v for i in range(rank))]):
                    total[row] += np.bincount(items, column, n)
        for at in range(0, n, ITEMS_SOLVED):
            sums = pa.array([total[:, at:at + ITEMS_SOLVED].tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([at]), sums, pa.array([0.0 if at else penalty])], ["at", "sums", "penalty"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, penalties = {}, {}
        for batch in batches:
            for at, sums, penalty in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                totals[at] = totals.get(at, 0.0) + np.frombuffer(sums.as_buffer()).reshape(width, -1)
                penalties[at] = penalties.get(at, 0.0) + penalty
        for at, total in totals.items():
            normal, right = np.zeros((total.shape[1], rank, rank)), total[-rank:].T
            normal[:, upper[0], upper[1]] = normal[:, upper[1], upper[0]] = total[:-rank].T
            solved = np.linalg.solve(normal + lam * np.eye(rank), right[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([at]), pa.array([solved.tobytes()], pa.binary()), pa.array([float((right * solved).sum())]), pa.array([penalties[at]])],
                ["at", "factors", "gain", "penalty"])

    sums = lists.select("places", "values").mapInArrow(add, "at long, sums binary, penalty double")
    rows = sums.repartition(tasks, "at").mapInArrow(solve, "at long, factors binary, gain double, penalty double").collect()
    found = np.zeros((n, rank))
    for row in rows:
        solved = np.frombuffer(row["factors"]).reshape(-1, rank)
        found[row["at"]:row["at"] + len(solved)] = solved
    return found, sum(row["gain"] for row in rows), sum(row["penalty"] for row in rows)


def _fit_with_copied_items(cells: DataFrame, rank: int, lam: float, seed: int, squares: float, tolerance: float, max_sweeps: int):
    """The factor fit where the items' sums fit into every task.

    Each user's ratings are stored once, as one row.  A sweep passes over them, so that
    neither ratings nor user factors are ever shuffled.
    """
    spark = cells.sparkSession
    start = cells.select("item_id").distinct().select("item_id", _hash_normal(F.col("item_id"), rank, seed).alias("factors")) \
        .orderBy("item_id").collect()
    ids, factors = [r["item_id"] for r in start], np.array([r["factors"] for r in start]).reshape(-1, rank)
    catalogue = F.broadcast(spark.createDataFrame(list(zip(ids, range(len(ids)))), "item_id long, place int"))
    # Every task sends sums of all items, so there are no more tasks than run at once.
    lists = checkpointed(cells.join(catalogue, "item_id").groupBy("user_id").agg(F.collect_list(F.struct("place", "v")).alias("r"))
                         .select("user_id", F.col("r.place").alias("places"), F.col("r.v").alias("values")), cache=False) \
        .coalesce(spark.sparkContext.defaultParallelism)

    before = float("inf")
    for sweep in range(1, max_sweeps + 1):
        used = factors
        factors, gain, penalty = _solved_items(lists, used, lam)
        if sweep % SWEEPS_PER_CUT:
            continue
        # With exact item solutions the squared errors follow from their gains.
        now = (squares - gain + lam * penalty) / 2
        if before - now <= tolerance * now:
            break
        before = now
    else:
        warnings.warn(f"the factors had not settled after {max_sweeps} sweeps")

    def users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, solved, *_ in _solved_users(batch.column(1), batch.column(2), used, lam):
                yield pa.RecordBatch.from_arrays([batch.column(0)[some], pa.array(list(solved), pa.list_(pa.float64()))], ["user_id", "factors"])

    items = spark.createDataFrame([(i, f.tolist()) for i, f in zip(ids, factors)], "item_id long, factors array<double>")
    return items, lists.mapInArrow(users, "user_id long, factors array<double>")


def fit_factors(centred: DataFrame, rank: int = 10, lam: float = 10.0, seed: int = 0, value: str = "centered",
                tolerance: float = 1e-4, max_sweeps: int = 300):
    """ALS on 1/2 sum (x.t - v)^2 + lam/2 (|X|^2 + |T|^2) over observed cells.

    Items start from seeded normal values; each sweep solves every user's and
    then every item's ridge system exactly, so the objective never rises.  The fit
    ends when ``SWEEPS_PER_CUT`` sweeps lower it by less than ``tolerance`` of its
    value, and warns if ``max_sweeps`` come first.  A catalogue whose sums take more than
    ``BROADCAST_BYTES`` is joined to the ratings instead of copied to the tasks.
    Returns (item factors, user factors) as DataFrames (id, factors).
    """
    spark = centred.sparkSession
    checkpoint_root(spark)
    cells = centred.select("user_id", "item_id", F.col(value).alias("v")).persist()
    squares = cells.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0
    items = cells.select("item_id").distinct().select("item_id", _hash_normal(F.col("item_id"), rank, seed).alias("factors"))
    if items.count() * 4 * rank * (rank + 3) <= BROADCAST_BYTES:
        found = _fit_with_copied_items(cells, rank, lam, seed, squares, tolerance, max_sweeps)
        cells.unpersist()
        return found
    # The catalogue stays the same, so one count decides for all sweeps.
    place = F.broadcast if items.count() * 8 * (rank + 2) <= BROADCAST_BYTES else lambda side: side
    before = float("inf")
    for sweep in range(1, max_sweeps + 1):
        users = _solve_batches(_normal_sums(cells.join(place(items), "item_id"), "user_id", "factors", "v", rank),
                               "user_id", lam, rank).drop("gain")
        if sweep % SWEEPS_PER_CUT == 0:
            users = users.checkpoint()
        solved = _solve_batches(_normal_sums(cells.join(users, "user_id"), "item_id", "factors", "v", rank),
                                "item_id", lam, rank)
        if sweep % SWEEPS_PER_CUT:
            items = solved.drop("gain")
            continue
        solved = solved.checkpoint()
        items = solved.drop("gain")
        # With exact item solutions the squared errors follow from their gains.
        gain = solved.agg(F.sum("gain")).first()[0] or 0.0
        penalty = users.agg(F.sum(_dot(F.col("factors"), F.col("factors")))).first()[0] or 0.0
        now = (squares - gain + lam * penalty) / 2
        if before - now <= tolerance * now:
            break
        before = now
    else:
        warnings.warn(f"the factors had not settled after {max_sweeps} sweeps")
    cells.unpersist()
    return items, users


def objective(centred: DataFrame, items: DataFrame, users: DataFrame, lam: float, rank: int = 10,
              value: str = "centered") -> float:
    cost, _, _ = cost_gradient(centred, items, users, lam, rank, value)
    return cost


def prediction_errors(rated: DataFrame, means: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """One row: how many of the ``rated`` rows have an item mean, and the root mean squared errors
    of predicting that mean (``item_mean_rmse``) and the mean plus the factor product (``factor_rmse``)."""
    known = bounded_broadcast(items.withColumnRenamed("factors", "x").join(means, "item_id"))
    off = F.col("rating") - F.col("item_mean")
    return rated.join(known, "item_id").join(users.withColumnRenamed("factors", "t"), "user_id").select(
        off.alias("of_mean"), (off - _dot(F.col("x"), F.col("t"))).alias("of_factors")).agg(
        F.count("*").alias("scored"), F.sqrt(F.avg(F.col("of_mean") * F.col("of_mean"))).alias("item_mean_rmse"),
        F.sqrt(F.avg(F.col("of_factors") * F.col("of_factors"))).alias("factor_rmse"))


def store_item_blocks(items: DataFrame) -> tuple[str, list[tuple[int, int, float, float]]]:
    """Write ``items`` in blocks, those with high bias and long factors first.

    Returns the folder and, for each block, its name, its number of items, and the largest
    bias and length of factors in it and all later blocks.  About ``ITEM_BLOCK`` items make a block.
    """
    spark, length = items.sparkSession, F.sqrt(_dot(F.col("factors"), F.col("factors")))
    folder = scratch_path(spark, "item-blocks")
    items = items.select("item_id", "factors", "bias", length.alias("length"))
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    items.repartitionByRange(blocks, (F.col("bias") + F.col("length")).desc(), "item_id") \
        .withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(folder)
    stored = spark.read.schema("item_id long, factors array<double>, bias double, length double, block int").parquet(folder)
    rows = stored.groupBy("block").agg(F.count("*").alias("n"), F.max("bias").alias("bias"), F.max("length").alias("length")).collect()
    found, bias, longest = [], -np.inf, 0.0
    for row in sorted(rows, key=lambda r: -r["block"]):
        bias, longest = max(bias, row["bias"]), max(longest, row["length"])
        found.append((row["block"], row["n"], bias, longest))
    return folder, found[::-1]


@lru_cache(maxsize=32)
def _stored_block(folder: str, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item ids, factors, biases) of one block, kept for a worker's next users."""
    store, base = fs.FileSystem.from_uri(folder)
    table = pq.read_table(posixpath.join(base, f"block={block}"), filesystem=store, partitioning=None).combine_chunks()
    factors = column_to_numpy(table["factors"])
    return table["item_id"].to_numpy(), factors, table["bias"].to_numpy()


def _slightly_less(scores: np.ndarray) -> np.ndarray:
    """``scores`` less a margin that covers their rounding."""
    return np.where(np.isfinite(scores), scores - 1e-9 * (1 + np.abs(scores)), scores)


def _best_items(t: np.ndarray, want: np.ndarray, folder: str, blocks: list[tuple], scores_at_once: int):
    """(places of users in ``t``, item ids, scores, ranks) of each user's ``want`` best items, best first.

    ``t`` holds the users' factors.  A user is done when no later block can hold a better item.
    """
    least, length = np.where(want > 0, -np.inf, np.inf), np.sqrt((t * t).sum(axis=1))
    # A few users at a time, so that the scores held do not grow with the block.
    step = max(1, scores_at_once // max(n for _, n, *_ in blocks))
    best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))] * -(-len(t) // step)
    for block, n, bias, longest in blocks:
        left = np.flatnonzero(_slightly_less(least) <= bias + length * longest)
        if not len(left):
            break
        ids, factors, biases = _stored_block(folder, block)
        for part in np.unique(left // step):
            some = left[left // step == part]
            scores, floor = t[some] @ factors.T + biases, least[some]
            # Users whose list is not full yet take as many items of the block as they may need.
            short = np.flatnonzero(floor == -np.inf)
            if len(short):
                most = min(int(want[some[short]].max()), n)
                floor[short] = np.partition(scores[short], n - most, axis=1)[:, n - most]
            rows, hits = np.nonzero(scores >= _slightly_less(floor)[:, None])
            # A matrix product rounds by its shape; these sums make equal items tie in all blocks.
            exact = (factors[hits] * t[some[rows]]).sum(axis=1) + biases[hits]
            users, items, values = (np.concatenate(pair) for pair in zip(best[part][:3], (some[rows], ids[hits], exact)))
            order = np.lexsort((items, -values, users))
            users, items, values = users[order], items[order], values[order]
            ranks = np.arange(1, len(users) + 1) - np.searchsorted(users, users)
            kept, last = ranks <= want[users], ranks == want[users]
            least[users[last]] = values[last]
            best[part] = users[kept], items[kept], values[kept], ranks[kept]
    return [np.concatenate(column) for column in zip(*best)]


def top_k(users: DataFrame, items: DataFrame, k: int, user_factors: Column | None = None,
          extra: str | None = None) -> DataFrame:
    """Each user's ``k`` best items by factor dot product plus item bias, ties to the lower item id.

    ``users`` has ``user_id`` (and ``factors`` unless ``user_factors`` gives an
    expression); ``items`` has (item_id, factors, bias).  With ``extra``, a
    user column of additional candidates to keep (e.g. the user's rating count,
    so that rated items can be removed afterwards).  The items are stored in blocks, which
    the users' tasks read one after another until no later block can change a top list.
    No (user, item) pair outside a user's top list becomes a row.
    """
    ship_package(users.sparkSession)
    folder, blocks = store_item_blocks(items)
    at_once = SCORES_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows or not blocks:
                continue
            users, ids, scores, ranks = _best_items(column_to_numpy(b.column(1)), k + column_to_numpy(b.column(2)).astype(np.int64), folder, blocks, at_once)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column_to_numpy(b.column(0)).astype(np.int64)[users]), pa.array(ids), pa.array(scores), pa.array(ranks.astype(np.int32))],
                names=["user_id", "item_id", "score", "rank"])

    # Users are few bytes but much work, so their tasks are not merged by size.
    tasks = max(int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")), users.sparkSession.sparkContext.defaultParallelism)
    return users.repartition(tasks) \
        .select("user_id", (user_factors if user_factors is not None else F.col("factors")).alias("f"),
                (F.col(extra) if extra else F.lit(0)).cast("long").alias("extra")) \
        .mapInArrow(run, "user_id long, item_id long, score double, rank int")

"""Explicit-feedback recommendation with Spark ML's block ALS."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.splits import unit_hash
from millrace.operators.vectors import dot, sum_by_position

#: Users and items that meet in a task, and users whose scores it holds at once.
USER_BLOCK, ITEM_BLOCK, SCORED_USERS = 4096, 2048, 512
#: Ratings of a block of items, unless one item has more, and products of ratings added up at once.
BLOCK_RATINGS, PRODUCTS = 4_000_000, 1 << 20
#: Share by which a bound on scores is raised, as sums of products are rounded.
ROUNDING = 1e-9


def fit_als(ratings: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 0.01,
            seed: int = 11, blocks: int | None = None) -> ALSModel:
    """Factorise ``user, item, rating`` into rank-``rank`` user and item factors.

    Spark's ALS partitions users and items into blocks and exchanges only factor
    blocks between iterations; ``blocks`` sets both block counts (default: Spark's).
    """
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
        coldStartStrategy="nan", seed=seed, implicitPrefs=False, nonnegative=False,
    )
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(ratings)


def predict_in_place(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """Each rating row with its ``prediction`` (NaN when the user or item is unknown).

    Rows are scored where they are, so repeated (user, item) pairs stay as many
    rows as they were, never multiplied by a join on the pair.
    """
    return model.transform(ratings)


def factor_rows(model: ALSModel) -> DataFrame:
    """``kind`` ('user' or 'item'), ``id``, ``factors`` (array<double>)."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id"), F.col("features").cast("array<double>").alias("factors"))
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id"), F.col("features").cast("array<double>").alias("factors"))
    return users.unionByName(items)


def factor_lines(factors: DataFrame) -> DataFrame:
    """``id,[f1, f2, ...]`` text lines of a factor table."""
    return factors.select(
        F.concat(
            F.col("id").cast("string"), F.lit(",["),
            F.array_join(F.transform("factors", lambda x: x.cast("string")), ", "), F.lit("]"),
        ).alias("value")
    )


def export_factors(model: ALSModel, user_dir: str, item_dir: str) -> None:
    """Write user and item factors as text folders of ``id,[f1, f2, ...]`` lines."""
    rows = factor_rows(model)
    factor_lines(rows.where(F.col("kind") == "user")).write.mode("overwrite").text(user_dir)
    factor_lines(rows.where(F.col("kind") == "item")).write.mode("overwrite").text(item_dir)


def split_evaluation(spark: SparkSession, ratings: DataFrame, fractions: Sequence[float], seed: int = 11,
                     key: str = "line_id", **als_args) -> DataFrame:
    """Per train fraction: fit ALS on a keyed random split, report train and test MSE.

    Test rows whose user or item is absent from the training part get no
    prediction; they are counted in ``n_dropped`` and left out of ``test_mse``.
    The ratings are cached once for all fractions.
    """
    data = ratings.withColumn("_u", unit_hash(key, seed)).cache()
    out = []
    try:
        for f in fractions:
            train = data.where(F.col("_u") < F.lit(f))
            model = fit_als(train, seed=seed, **als_args)
            learnt, known = F.col("_u") < F.lit(f), ~F.isnan("prediction")
            err = F.pow(F.col("rating") - F.col("prediction"), 2)
            out.append((float(f), *predict_in_place(model, data).agg(
                F.avg(F.when(learnt, err)), F.avg(F.when(~learnt & known, err)),
                F.count_if(learnt), F.count_if(~learnt & known), F.count_if(~learnt & ~known),
            ).first()))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        out, "train_fraction double, train_mse double, test_mse double, n_train bigint, n_test bigint, n_dropped bigint"
    )


def user_item_lists(ratings: DataFrame) -> DataFrame:
    """``user, items`` (ascending, repeats kept), ``n`` per user."""
    return ratings.groupBy("user").agg(F.sort_array(F.collect_list("item")).alias("items"), F.count("*").alias("n"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``user, item, rating, rated_at, versions``: each user's latest rating of an item
    (no time is the oldest, then the larger ``line_id`` wins) and how many there were."""
    latest = F.max(F.struct("rated_at", "line_id", "rating")).alias("_last")
    return ratings.groupBy("user", "item").agg(latest, F.count("*").alias("versions")).select(
        "user", "item", "_last.rating", "_last.rated_at", "versions")


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def main_axis(users: DataFrame) -> list[float]:
    """The unit vector along the users' mean factors, or zeros if they have no direction."""
    mean = [r["total"] or 0.0 for r in sum_by_position(users, "factors").orderBy("pos").collect()]
    length = float(np.linalg.norm(mean))
    return [v / length for v in mean] if length else [0.0] * len(mean)


def along_and_across(table: DataFrame, axis: list[float]) -> DataFrame:
    """``table`` with the part of ``factors`` ``along`` the axis and the length of the rest, ``across``."""
    along = dot(F.col("factors"), axis)
    square = F.aggregate("factors", F.lit(0.0), lambda total, v: total + v * v)
    return table.withColumn("along", along).withColumn("across", F.sqrt(F.greatest(square - F.col("along") * F.col("along"), F.lit(0.0))))


def item_shelves(items: DataFrame, mean_along: float, mean_across: float) -> DataFrame:
    """The items on numbered shelves of about ``ITEM_BLOCK``, those that an average user may like best on shelf 0."""
    shelves = max(1, -(-items.count() // ITEM_BLOCK))
    promise = F.col("along") * mean_along + F.col("across") * mean_across
    ranged = items.withColumn("promise", promise).repartitionByRange(shelves, F.desc("promise"), "id")
    # The ranges are drawn from a sample, so they are stored before anything relies on them.
    return ranged.withColumn("shelf", F.spark_partition_id()).drop("promise").checkpoint()


def open_shelves(users: DataFrame, items: DataFrame) -> DataFrame:
    """``user, team, factors, floor, shelf`` for every shelf but the first that may hold an item scoring
    at least the user's ``floor``.

    A score is the product of both parts along the axis plus at most the product of the lengths
    across it, so a shelf's extremes bound all its scores. They are one small row per shelf; item
    numbers have 32 bits, so there are at most ``2^31 / ITEM_BLOCK`` of them.
    """
    extremes = items.where("shelf > 0").groupBy("shelf").agg(F.min("along").alias("low"), F.max("along").alias("high"), F.max("across").alias("wide"))
    every = extremes.agg(F.collect_list(F.struct("shelf", "low", "high", "wide")).alias("extremes"))

    def may_reach(shelf: Column) -> Column:
        size = F.abs("along") * F.greatest(F.abs(shelf["low"]), F.abs(shelf["high"])) + F.col("across") * shelf["wide"]
        bound = F.greatest(F.col("along") * shelf["low"], F.col("along") * shelf["high"]) + F.col("across") * shelf["wide"]
        return bound + size * ROUNDING >= F.col("floor")

    return users.join(F.broadcast(every)).select("user", "team", "factors", "floor", F.explode(F.filter("extremes", may_reach)["shelf"]).alias("shelf"))


def best_on_shelves(asked: DataFrame, items: DataFrame, rated: DataFrame, top: int) -> DataFrame:
    """``user, item, score``: of every shelf that a user is ``asked`` for (``user, team, factors,
    floor, shelf``), the ``top`` unrated items that score at least the ``floor``.

    A task scores a team of users on one shelf by matrix products, and orders only scores that
    reach the floor, or a user's last place on the shelf where many do.
    """
    none, no_factors = F.lit(None).cast("int"), F.lit(None).cast("array<double>")
    no_floor = F.lit(None).cast("double")
    wanted = asked.select("team", "shelf").distinct()
    rows = asked.select("team", "shelf", "user", none.alias("item"), "factors", "floor").union(
        items.join(wanted, "shelf").select("team", "shelf", none, "id", "factors", no_floor),
    ).union(rated.join(asked.select("user", "shelf", "team"), ["user", "shelf"]).select("team", "shelf", "user", "item", no_factors, no_floor))

    def best(block: pd.DataFrame) -> pd.DataFrame:
        people, things = block[block["item"].isna()].sort_values("user"), block[block["user"].isna()].sort_values("item")
        if people.empty or things.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        users, names, factors = people["user"].to_numpy(), things["item"].to_numpy(), np.stack(things["factors"]).T
        known = block[block["factors"].isna()].sort_values("user")
        of, at = np.searchsorted(users, known["user"]), np.searchsorted(names, known["item"])
        found = []
        for start in range(0, len(users), SCORED_USERS):
            part = slice(start, start + SCORED_USERS)
            scores, floor = np.stack(people["factors"].iloc[part]) @ factors, people["floor"].to_numpy(copy=True)[part, None]
            own = slice(*np.searchsorted(of, [start, start + SCORED_USERS]))
            scores[of[own] - start, at[own]] = -np.inf
            many = np.count_nonzero(scores >= floor, axis=1) > 4 * top
            if many.any():
                floor[many, 0] = np.partition(scores[many], -top, axis=1)[:, -top]
            row, item = np.nonzero((scores >= floor) & (scores > -np.inf))
            score = scores[row, item]
            order = np.lexsort((item, -score, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < top]
            found.append(pd.DataFrame({"user": users[part][row[order]], "item": names[item[order]], "score": score[order]}))
        return pd.concat(found)

    return rows.groupBy("team", "shelf").applyInPandas(best, "user int, item int, score double")


def recommend_unrated(ratings: DataFrame, users: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``user, place, item, score, user_factors, item_factors``: for every user the ``top``
    items without a rating of theirs, by the dot product of the factors.

    ``users`` and ``items`` have ``id`` and ``factors``. Equal scores go by the smaller item.
    Items lie on shelves by how well they may score. Every user is scored on the first shelf,
    and then only on those whose bound reaches the user's last place so far, so that most
    products are never computed and none that matters is left out.
    """
    axis = main_axis(users)
    teams = max(1, -(-users.count() // USER_BLOCK))
    people = along_and_across(users.select(F.col("id").alias("user"), block_of("id", teams).alias("team"), "factors"), axis)
    mean = people.agg(F.avg("along"), F.avg("across")).first()
    shelved = item_shelves(along_and_across(items.select("id", "factors"), axis), mean[0] or 0.0, mean[1] or 0.0)
    rated = ratings.select("user", "item").join(shelved.select(F.col("id").alias("item"), "shelf"), "item")

    lowest = F.lit(float("-inf"))
    first = best_on_shelves(people.select("user", "team", "factors", lowest.alias("floor"), F.lit(0).alias("shelf")), shelved, rated, top).checkpoint()
    full = first.groupBy("user").agg(F.min("score").alias("last"), F.count("*").alias("n")).where(F.col("n") == top)
    floors = people.join(full.select("user", "last"), "user", "left").withColumn("floor", F.coalesce("last", lowest))
    others = best_on_shelves(open_shelves(floors, shelved).checkpoint(), shelved, rated, top)

    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    chosen = first.union(others).withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return chosen.join(users.select(F.col("id").alias("user"), F.col("factors").alias("user_factors")), "user").join(
        items.select(F.col("id").alias("item"), F.col("factors").alias("item_factors")), "item",
    ).select("user", "place", "item", "score", "user_factors", "item_factors")


def item_blocks(items: DataFrame) -> DataFrame:
    """``items`` (``item, n``, its ratings, and more) with their ``block``, its ``size`` and their place ``at`` in it.

    Items with similar numbers of ratings share blocks of about ``ITEM_BLOCK`` items and at most
    ``BLOCK_RATINGS`` ratings, so that few blocks have most ratings and a user meets few blocks.
    """
    kind = F.floor(F.log2("n")).alias("kind")
    blocks = F.ceil(F.greatest(F.count("*") / ITEM_BLOCK, F.sum("n") / BLOCK_RATINGS)).alias("blocks")
    kinds = items.groupBy(kind).agg(blocks)
    number = F.col("kind") + 64 * F.pmod(F.xxhash64("item"), "blocks")
    block = Window.partitionBy("block")
    return items.select("*", kind).join(F.broadcast(kinds), "kind").withColumn("block", number).drop("kind", "blocks").withColumns({
        "size": F.count("*").over(block).cast("int"), "at": F.row_number().over(block.orderBy("item")) - 1})


def leading(group: np.ndarray, value: np.ndarray, common: np.ndarray, name: np.ndarray, top: int) -> np.ndarray:
    """The positions of the ``top`` rows of every group by ``value`` (below 2^31 in size), then ``common``, then smaller ``name``."""
    key = (group << 32) - value
    ordered = np.sort(key)
    starts = np.searchsorted(ordered, (np.arange(group.max(initial=0) + 2) << 32) - (1 << 31))
    last = ordered[np.maximum(np.minimum(starts[:-1] + top, starts[1:]) - 1, 0)] if len(key) else key
    near = np.flatnonzero(key <= last[group])
    near = near[np.lexsort((name[near], -common[near], key[near]))]
    first = np.searchsorted(group[near], group[near])
    return near[np.arange(len(near)) - first < top]


def add_products(dots: np.ndarray, common: np.ndarray, left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> None:
    """Add the products of every user's ratings on the left with theirs on the right to the items' cells.

    A side has where each user's ratings end (from 0 on), their items' places and their values.
    """
    (ends_a, at_a, value_a), (ends_b, at_b, value_b) = left, right
    owner = np.repeat(np.arange(len(ends_a) - 1), np.diff(ends_a))
    times, width = np.diff(ends_b)[owner], dots.shape[1]
    done = np.concatenate([[0], np.cumsum(times)])
    start = 0
    while start < len(owner):
        stop = max(start + 1, int(np.searchsorted(done, done[start] + PRODUCTS, side="right")) - 1)
        part = slice(start, stop)
        other = np.arange(done[start], done[stop]) + np.repeat(ends_b[owner[part]] - done[part], times[part])
        cells = np.repeat(at_a[part].astype(np.int64) * width, times[part]) + at_b[other]
        np.add.at(dots.reshape(-1), cells, np.repeat(value_a[part], times[part]) * value_b[other])
        np.add.at(common.reshape(-1), cells, 1)
        start = stop


def similar_items(ratings: DataFrame, top: int = 10) -> DataFrame:
    """``item, place, similar_item, similarity, common_users``: the ``top`` items rated most
    alike by the same users, by the cosine of their ratings to 9 decimals.

    ``ratings`` has one row per user and item. Equal similarities go by more common
    users, then by the smaller item; items rated only 0 are left out. A task adds up
    all pairs of two blocks of items, user by user, and returns the ``top`` of every item
    in the other block, so pairs are neither rows nor shuffled.
    """
    norms = ratings.groupBy("item").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm"), F.count("*").alias("n")).where("norm > 0")
    items = item_blocks(norms.checkpoint()).drop("n").checkpoint()
    given = F.struct("at", "item", "norm", F.col("rating").cast("double").alias("rating"))
    lists = ratings.select("user", "item", "rating").join(items, "item").repartition("user").groupBy("user", "block", "size").agg(F.collect_list(given).alias("given"))
    a, b = (lists.select("user", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "size")],
                         *[F.col("given")[c].alias(f"{c}_{side}") for c in ("at", "item", "norm", "rating")]) for side in "ab")
    met = a.join(b, "user").where("block_a < block_b or (block_a = block_b and size(at_a) > 1)").drop("user")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, norms, dots = [], [], None
        for batch in batches:
            if dots is None:
                same = batch["block_a"][0] == batch["block_b"][0]
                shape = batch["size_a"][0].as_py(), batch["size_b"][0].as_py()
                names, norms = [np.zeros(n, np.int32) for n in shape], [np.zeros(n) for n in shape]
                dots, common = np.zeros(shape), np.zeros(shape, np.int64)
            sides = []
            for side, name, norm in zip("ab", names, norms):
                at, item, square, value = (batch[f"{c}_{side}"].flatten().to_numpy() for c in ("at", "item", "norm", "rating"))
                name[at], norm[at] = item, square
                ends = np.asarray(batch[f"at_{side}"].offsets).astype(np.int64)
                sides.append((ends - ends[0], at, value))
            add_products(dots, common, *sides)
        if same:
            np.fill_diagonal(common, 0)
        at = np.nonzero(common)
        common, cosine = common[at], dots[at] / np.sqrt(norms[0][at[0]] * norms[1][at[1]])
        size = np.abs(cosine) * 1e9
        value = (np.sign(cosine) * np.floor(size + 0.5)).astype(np.int64)
        # Whether these are rounded up or down is left to the final order, so they go there whatever their place.
        unsure = np.abs(size % 1 - 0.5) < 1e-5
        value[unsure] = -(1 << 30)
        for one, other in ((0, 1),) if same else ((0, 1), (1, 0)):
            chosen = unsure.copy()
            chosen[leading(at[one], value, common, names[other][at[other]], top)] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (names[one][at[one][chosen]], names[other][at[other][chosen]], cosine[chosen], common[chosen])],
                ["item", "similar_item", "cosine", "common_users"])

    found = met.groupBy("block_a", "block_b").applyInArrow(best, "item int, similar_item int, cosine double, common_users bigint")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("common_users"), "similar_item")
    return found.withColumn("similarity", F.round("cosine", 9)).withColumn("place", F.row_number().over(order)).where(F.col("place") <= top).select(
        "item", "place", "similar_item", "similarity", "common_users")

"""Recommended items against all scores, and typed feeds with known columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from millrace.operators import recommend
from millrace.plans import feed_jobs, model_jobs
from millrace.sources.records import load_delimited
from tests.conftest import tables


def test_recommended_items_are_the_best_unrated(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 7)
    monkeypatch.setattr(recommend, "ITEM_BLOCK", 9)
    rng = np.random.default_rng(1)
    users, items = (rng.integers(-2, 3, (n, 3)).astype(float) for n in (20, 30))
    rated = {(u, i) for u in range(20) for i in range(30) if (u * i) % 3 == 0 or u == 4}
    u, i = (spark.createDataFrame([(k, f.tolist()) for k, f in enumerate(t)], "id int, factors array<double>") for t in (users, items))
    got = recommend.recommend_unrated(spark.createDataFrame(list(rated), "user int, item int"), u, i, top=5).collect()
    expected = {
        (user, place, item) for user in range(20)
        for place, item in enumerate(sorted((k for k in range(30) if (user, k) not in rated), key=lambda k: (-(users[user] @ items[k]), k))[:5], 1)}
    assert {(r.user, r.place, r.item) for r in got} == expected and len(got) == len(expected)
    assert all(r.score == np.dot(r.user_factors, r.item_factors) for r in got)


def test_shelves_out_of_reach_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEM_BLOCK", 20)
    rng = np.random.default_rng(2)
    users = rng.normal(1, 0.2, (30, 4))
    items = rng.normal(1, 0.2, (200, 4)) * np.linspace(0.1, 3, 200)[:, None]
    u, i = (spark.createDataFrame([(k, f.tolist()) for k, f in enumerate(t)], "id int, factors array<double>") for t in (users, items))
    asked = []
    search = recommend.open_shelves
    monkeypatch.setattr(recommend, "open_shelves", lambda *tables: asked.append(search(*tables)) or asked[-1])
    got = recommend.recommend_unrated(spark.createDataFrame([], "user int, item int"), u, i, top=3).collect()
    best = np.argsort(-(users @ items.T), axis=1)[:, :3]
    assert {(r.user, r.place, r.item) for r in got} == {(k, place, int(item)) for k in range(30) for place, item in enumerate(best[k], 1)}
    assert asked[0].count() < 30 * 9 / 3


def test_only_scores_that_reach_the_floor_leave_a_shelf(spark, monkeypatch):
    monkeypatch.setattr(recommend, "SCORED_USERS", 4)
    users, items = np.arange(1, 11), np.arange(60) // 2
    asked = spark.createDataFrame([(int(u), 0, [float(u)], float(u * (20 + u)), 0) for u in users], "user int, team int, factors array<double>, floor double, shelf int")
    shelf = spark.createDataFrame([(k, [float(v)], 0) for k, v in enumerate(items)], "id int, factors array<double>, shelf int")
    rated = spark.createDataFrame([(3, 59, 0), (9, 58, 0)], "user int, item int, shelf int")
    got = recommend.best_on_shelves(asked, shelf, rated, top=3).collect()
    expected = {
        (int(u), k) for u in users
        for k in sorted((k for k in range(60) if items[k] >= 20 + u and (u, k) not in {(3, 59), (9, 58)}), key=lambda k: (-items[k], k))[:3]}
    assert {(r.user, r.item) for r in got} == expected and len(got) == len(expected)


def test_similar_items_in_small_blocks(spark, monkeypatch):
    ratings = model_jobs.current_ratings(spark, tables("sf0.001")).checkpoint()
    whole = sorted(map(tuple, recommend.similar_items(ratings).collect()))
    monkeypatch.setattr(recommend, "USER_BLOCK", 11)
    monkeypatch.setattr(recommend, "ITEM_BLOCK", 60)
    assert sorted(map(tuple, recommend.similar_items(ratings).collect())) == whole


def test_similar_items_of_skewed_ratings(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEM_BLOCK", 20)
    monkeypatch.setattr(recommend, "BLOCK_RATINGS", 150)
    rng = np.random.default_rng(3)
    table = np.where(rng.random((80, 120)) < np.linspace(0.02, 1, 120) ** 3, rng.integers(0, 6, (80, 120)) / 2, np.nan)
    ratings = spark.createDataFrame([(int(u), int(i), float(table[u, i])) for u, i in np.argwhere(~np.isnan(table))], "user int, item int, rating double")
    got = recommend.similar_items(ratings, top=4).collect()
    values, there = np.nan_to_num(table), (~np.isnan(table)).astype(int)
    norms, common, expected = (values**2).sum(0), there.T @ there, set()
    for a in np.flatnonzero(norms):
        others = [(-round((values[:, a] @ values[:, b]) / np.sqrt(norms[a] * norms[b]), 9), -int(common[a, b]), int(b))
                  for b in np.flatnonzero(norms) if b != a and common[a, b]]
        expected |= {(int(a), place, b, -s, -n) for place, (s, n, b) in enumerate(sorted(others)[:4], 1)}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)

    # The most rated items share blocks, so that most of a user's ratings lie in few of them.
    items = ratings.groupBy("item").agg(F.count("*").alias("n"))
    blocks = recommend.item_blocks(items).groupBy("block").agg(F.min("n"), F.max("n"), F.count("*"), F.max("size"), F.max("at")).collect()
    assert all(most < 2 * least and n == size == at + 1 for _, least, most, n, size, at in blocks)


def test_recommendations_fit_the_ratings(spark):
    got = model_jobs.recommend_items(spark, tables("sf0.01")).checkpoint()
    ratings = model_jobs.current_ratings(spark, tables("sf0.01"))
    assert got.join(ratings, ["user", "item"]).isEmpty()
    assert got.select("user").distinct().count() == ratings.select("user").distinct().count()
    factors = ratings.join(got.select("user", "user_factors").distinct(), "user").join(got.select("item", "item_factors").distinct(), "item")
    rows = factors.select("rating", "user_factors", "item_factors").toPandas()
    scores = (np.stack(rows["user_factors"]) * np.stack(rows["item_factors"])).sum(1)
    assert np.mean((scores - rows["rating"]) ** 2) <= 0.6


def test_delimited_lines_and_their_profile(spark):
    # Made up for the test, with lines that are broken on purpose.
    lines = ["a|\t7 |x", "b|+07", " |-3", "c|7.5", "d", None, "|99999999999", "a|7"]
    loaded = load_delimited(spark.createDataFrame(list(enumerate(lines)), "id int, line string"), "|", "name string, age int", "id")
    assert [tuple(r) for r in loaded.rows.orderBy("id").collect()] == [(0, "a", 7), (1, "b", 7), (2, " ", -3), (7, "a", 7)]
    assert {r.id for r in loaded.rejected.collect()} == {3, 4, 5, 6}
    assert [tuple(r) for r in feed_jobs.column_profile(loaded, "f").collect()] == [
        ("f", 1, "name", 4, 4, 3, None, None), ("f", 2, "age", 4, 4, 2, -3.0, 7.0)]


def test_feed_profiles_count_every_line(spark):
    folder = tables("odd")
    got = feed_jobs.load_text_feeds(spark, folder).collect()
    assert [(r.feed, r.position) for r in got] == [("people", 1), ("people", 2), ("ratings", 1), ("ratings", 2), ("ratings", 3), ("targets", 1), ("targets", 2)]
    sizes = {feed: spark.read.parquet(f"{folder}/{table}.parquet").count() for feed, table, *_ in feed_jobs.FEEDS}
    assert all(r.loaded + r.rejected == sizes[r.feed] for r in got)
    people = load_delimited(spark.read.parquet(f"{folder}/person_lines.parquet"), ",", "name string, age int", "rec_id").rows
    assert got[1].distinct_values == people.agg(F.count_distinct("age")).first()[0]

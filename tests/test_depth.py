"""Clicks from the home page, against a plain search. The links are made up for the tests."""

from __future__ import annotations

import random

import pytest

from millrace.operators import depth
from millrace.plans import graph_jobs
from millrace.sources.links import load_edges
from millrace.sources.tables import read_table
from tests.conftest import tables


def site(url):
    start = url.find("://")
    slash = url.find("/", start + 3 if start >= 0 else 0)
    return url[:slash] if slash >= 0 else url


def searched(edges):
    """Lowers depths along all links until none changes."""
    pages = {p for e in edges for p in e}
    depths = {p: 0 for p in pages if p == site(p) + "/"}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if site(a) == site(b) and a in depths and depths[a] + 1 < depths.get(b, 1 << 30):
                depths[b] = depths[a] + 1
                changed = True
    return {(p, site(p), depths.get(p)) for p in pages}


def random_links(seed):
    rng = random.Random(seed)
    sites = ["http://a.b", "https://é.org", "plain", "x://y"]
    pages = [s + rest for s in sites for rest in ("", "/", "/1", "/2", "/3/4", "/5?u=http://a.b/", "/6", "/7")]
    return sorted({(rng.choice(pages), rng.choice(pages)) for _ in range(150)})


@pytest.mark.parametrize("limit", [200_000, 20, 0])
def test_depths_match_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(depth, "SITE_LINKS", limit)
    edges = random_links(limit)
    got = [tuple(r) for r in depth.page_depths(spark.createDataFrame(edges, "src string, dst string")).collect()]
    assert set(got) == searched(edges) and len(got) == len(set(got))


def test_long_paths_and_the_last_round(spark, monkeypatch):
    path = spark.range(5000).selectExpr("concat('s/', if(id = 0, '', string(id))) as src", "concat('s/', id + 1) as dst")
    assert depth.page_depths(path).where("page = concat('s/', if(depth = 0, '', string(depth)))").count() == 5001
    monkeypatch.setattr(depth, "SITE_LINKS", 0)
    short = path.where("dst in ('s/1', 's/2', 's/3')")
    assert depth.page_depths(short, max_rounds=4).where("depth is not null").count() == 4
    with pytest.raises(depth.DepthsUnfinished):
        depth.page_depths(short, max_rounds=2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_depths_of_the_link_table(spark, folder):
    edges = [tuple(r) for r in load_edges(read_table(spark, tables(folder), "link_lines")).select("src", "dst").collect()]
    assert {tuple(r) for r in graph_jobs.page_depth(spark, tables(folder)).collect()} == searched(edges)

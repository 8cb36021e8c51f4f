"""How many clicks pages lie from the home page of their site."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import run_folder

#: Links of a site that one task searches; larger sites are searched by all tasks together.
SITE_LINKS = 200_000


class DepthsUnfinished(RuntimeError):
    """Raised when pages are still being reached at the last round allowed."""


def site_of(url: str) -> Column:
    """The part of a URL before its path, or before its first ``/`` if it has no scheme."""
    scheme = F.instr(url, "://")
    slash = F.call_function("locate", F.lit("/"), F.col(url), F.when(scheme > 0, scheme + 3).otherwise(1))
    return F.when(slash > 0, F.substring(F.col(url), F.lit(1), slash - 1)).otherwise(F.col(url))


def clicks_from_home(links: pd.DataFrame) -> pd.DataFrame:
    """``page, depth`` of all pages that the links of one site lead to from its home page."""
    targets = links.groupby("src")["dst"].agg(list).to_dict()
    home = links["site"].iloc[0] + "/"
    depths, reached = {home: 0}, [home]
    for page in reached:
        for target in targets.get(page, ()):
            if target not in depths:
                depths[target] = depths[page] + 1
                reached.append(target)
    return pd.DataFrame({"page": reached, "depth": [depths[page] for page in reached]})


def search_together(links: DataFrame, sites: DataFrame, max_rounds: int) -> DataFrame:
    """``page, depth`` like ``clicks_from_home``, for sites of any size: one round for each click."""
    spark = links.sparkSession
    folder = run_folder(spark, "page_depth")
    links = links.join(sites, "site", "left_semi").select("src", "dst").cache()
    sites.select(F.concat("site", F.lit("/")).alias("page")).write.parquet(f"{folder}/depth=0")
    try:
        for depth in range(1, max_rounds + 2):
            known = spark.read.schema("page string, depth int").parquet(folder)
            newest = spark.read.schema("page string").parquet(f"{folder}/depth={depth - 1}")
            if newest.isEmpty():
                return known
            if depth > max_rounds:
                break
            reached = links.join(newest.withColumnRenamed("page", "src"), "src", "left_semi").select(F.col("dst").alias("page")).distinct()
            reached.join(known, "page", "left_anti").write.parquet(f"{folder}/depth={depth}")
    finally:
        links.unpersist()
    raise DepthsUnfinished(f"pages are still being reached after {max_rounds} clicks")


def page_depths(edges: DataFrame, max_rounds: int = 20_000) -> DataFrame:
    """``page, site, depth`` of every page of the links ``src, dst``: the fewest clicks from the
    site's home page over pages of that site, null if there is no such way.

    Most sites are small enough for one task each, however long their paths. The others take a
    round for each click, and an error is raised if ``max_rounds`` are not enough.
    """
    pages = edges.select(F.explode(F.array("src", "dst")).alias("page")).distinct().withColumn("site", site_of("page"))
    links = edges.select("src", "dst", site_of("src").alias("site")).where((site_of("dst") == F.col("site")) & (F.col("src") != F.col("dst"))).checkpoint()
    large = links.groupBy("site").agg(F.count("*").alias("links")).where(F.col("links") > SITE_LINKS).select("site").checkpoint()
    small = links.join(large, "site", "left_anti")
    depths = small.groupBy("site").applyInPandas(clicks_from_home, "page string, depth int")
    if not large.isEmpty():
        depths = depths.union(search_together(links, large, max_rounds).select("page", "depth"))
    home = F.when(F.col("page") == F.concat("site", F.lit("/")), 0)
    return pages.join(depths, "page", "left").select("page", "site", F.coalesce("depth", home).cast("int").alias("depth"))

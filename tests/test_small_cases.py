"""Small hand-made inputs with known answers for the text, people, log, cell and
graph operators. All inputs here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.functions.text import space_tokens
from millrace.operators import graph, people, text, wide
from millrace.operators.vectors import sum_by_position
from millrace.sources import cells, records
from millrace.sources.links import load_edges


def test_space_tokens_follow_single_space_rule(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), ("\tx y",)], "value string")
    got = [r[0] for r in df.select(space_tokens("value")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["\tx", "y"]]


def test_word_count_sums_to_token_count(spark):
    df = spark.createDataFrame([("a b a",), ("",), ("b  c ",)], "value string")
    counts = {r["word"]: r["n"] for r in text.word_count(df).collect()}
    assert counts == {"a": 2, "b": 2, "": 2, "c": 1}


def test_lines_containing_counts_lines_not_occurrences(spark):
    df = spark.createDataFrame([("aaa",), ("A b",), ("",), ("ab",)], "value string")
    got = {r["needle"]: r["n"] for r in text.lines_containing(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 2}


def test_line_count_adds_total_row(spark):
    df = spark.createDataFrame([("f1", "a b"), ("f1", ""), ("f2", "c")], "file_name string, value string")
    got = {r["file_name"]: (r["lines"], r["words"]) for r in text.line_count(df).collect()}
    assert got == {"f1": (2, 3), "f2": (1, 1), None: (3, 4)}


def test_person_records_accept_and_reject(spark):
    lines = spark.createDataFrame(
        [(1, "Ann, 13"), (2, "Bo,19,x"), (3, "Cy,old"), (4, "Di"), (5, " Ed,\t017 "), (6, "Fy,99999999999"),
         (7, ",5"), (8, "Gu,-3"), (9, ""), (10, "Ha,1.5")],
        "rec_id bigint, line string",
    )
    loaded = records.load_person_records(lines)
    rows = {r["rec_id"]: (r["name"], r["age"]) for r in loaded.rows.collect()}
    assert rows == {1: ("Ann", 13), 2: ("Bo", 19), 5: (" Ed", 17), 7: ("", 5), 8: ("Gu", -3)}
    assert sorted(r["rec_id"] for r in loaded.rejected.collect()) == [3, 4, 6, 9, 10]


def test_person_json_is_strict(spark):
    docs = spark.createDataFrame(
        [(1, '{"name":"a","age":17}'), (2, ' {"age":"17","name":"b"} '), (3, '{"name":"c","age":17.5}'),
         (4, '{name: "d", age: 4}'), (5, '[{"name":"e"}]'), (6, '{"name":"f","age":1'), (7, '{"name":"g"} x'),
         (8, '{"name":5,"age":99999999999999999999}'), (9, ''), (10, '{"name":"h\\u00e9","extra":{"k":[1]}}')],
        "rec_id bigint, doc string",
    )
    loaded = records.load_person_json(docs)
    rows = {r["rec_id"]: (r["name"], r["age"]) for r in loaded.rows.collect()}
    assert rows == {1: ("a", 17), 2: ("b", None), 3: ("c", None), 8: (None, None), 10: ("hé", None)}
    assert sorted(r["rec_id"] for r in loaded.rejected.collect()) == [4, 5, 6, 7, 9]


def test_expand_ages_and_total(spark):
    ppl = spark.createDataFrame([(1, "a", 2), (2, "b", 0), (3, "c", -1)], "rec_id bigint, name string, age int")
    tags = sorted((r["rec_id"], r["i"], r["tag"]) for r in people.expand_ages(ppl).collect())
    assert tags == [(1, 0, "tag2:0"), (1, 1, "tag2:1")]
    total = people.age_total(ppl).first()
    assert (total["people"], total["total"]) == (3, 1)
    empty = people.age_total(ppl.where("age > 100")).first()
    assert (empty["people"], empty["total"]) == (0, None)


LINE = '10.10.10.10 - {user} [18/Jan/2013:17:56:07 +1100] "GET /a HTTP/1.1" 304 {b} "http://r/" "Mozilla"'


def test_cohort_overlap_current_versions_and_prefix(spark):
    def cell(key, q, v, t):
        return (key, "cf", q, v.encode(), t)

    schema = "row_key string, family string, qualifier string, value binary, written_at timestamp"
    import datetime as dt
    t0, t1 = dt.datetime(2014, 4, 1), dt.datetime(2014, 4, 2)
    left = spark.createDataFrame(
        [cell("201404a", "SERV_I", "a", t0), cell("201404b", "SERV_I", "a", t0), cell("201404c", "SERV_I", "b", t0),
         cell("201404d", "SERV_I", "old", t0), cell("201404d", "SERV_I", "c", t1), cell("201405e", "SERV_I", "c", t0),
         cell("201404f", "FEE", "c", t0)],
        schema,
    )
    right = spark.createDataFrame(
        [cell("201403x", "SERV_ID", "a", t0), cell("201403y", "SERV_ID", "old", t0), cell("201404z", "SERV_ID", "b", t0)],
        schema,
    )
    got = sorted(r["id"] for r in wide.cohort_overlap(left, right, ("cf", "SERV_I"), ("cf", "SERV_ID"), "201404", "201403").collect())
    assert got == ["a"]
    col = {r["row_key"]: r["value"] for r in cells.scan_column(left, "cf", "SERV_I").collect()}
    assert col["201404d"] == "c" and "201404f" not in col


@pytest.mark.parametrize("source_links", [1_000_000, 1])
def test_pagerank_two_rounds_by_hand(spark, monkeypatch, source_links):
    monkeypatch.setattr(graph, "SOURCE_LINKS", source_links)
    lines = spark.createDataFrame(
        [("a b",), ("a  b",), ("a\tc",), ("b c",), ("c a",), ("c e",), ("d c",), ("x",)], "line string"
    )
    edges = load_edges(lines)
    r1 = {r["node"]: r["rank"] for r in graph.pagerank(edges, iterations=1).collect()}
    assert r1 == pytest.approx({"a": 0.575, "b": 0.575, "e": 0.575, "c": 2.275})
    r2 = {r["node"]: r["rank"] for r in graph.pagerank(edges, iterations=2).collect()}
    assert r2 == pytest.approx({"a": 1.116875, "e": 1.116875, "b": 0.394375, "c": 0.883125})


def test_transitive_closure_on_a_cycle(spark):
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("3", "4")], "src string, dst string")
    pairs = {(r["src"], r["dst"]) for r in graph.transitive_closure(edges).collect()}
    assert pairs == {(s, d) for s in "123" for d in "1234"}


def test_transitive_closure_raises_at_cap(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(6)], "src string, dst string")
    with pytest.raises(graph.ClosureDidNotConverge):
        graph.transitive_closure(edges, max_iterations=2)


def test_transitive_closure_of_long_paths_and_random_graphs(spark):
    chain = spark.range(5000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert graph.transitive_closure(chain).agg(F.count("*"), F.sum(F.col("dst") - F.col("src"))).first()[0] == 5000 * 5001 // 2
    rng = random.Random(6)
    links = {(100 * g + rng.randrange(n), 100 * g + rng.randrange(n)) for g, n in enumerate([4, 8, 12, 20, 40, 60]) for _ in range(n + g)}
    reach = set(links)
    while True:
        more = reach | {(a, d) for a, b in reach for c, d in links if b == c}
        if more == reach:
            break
        reach = more
    got = [(r.src, r.dst) for r in graph.transitive_closure(spark.createDataFrame(sorted(links), "src long, dst long")).collect()]
    assert sorted(got) == sorted(reach)


def test_adjacency_sorted_distinct(spark):
    edges = load_edges(spark.createDataFrame([("a c",), ("a b",), ("a c",), ("b b",)], "line string"))
    got = {r["src"]: (r["neighbors"], r["out_degree"]) for r in graph.adjacency(edges).collect()}
    assert got == {"a": (["b", "c"], 2), "b": (["b"], 1)}


def test_append_suffix_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, f"v{i}" if i % 3 else "") for i in range(50)], "line_id bigint, value string")
    one = {r[0]: r[1] for r in text.append_suffix(df.coalesce(1), "ff").collect()}
    many = {r[0]: r[1] for r in text.append_suffix(df.repartition(7), "ff").collect()}
    assert one == many and one[0] == "ff" and one[1] == "v1ff"


def test_running_sums_span_partitions(spark):
    # Made-up counts: one large group spread over several range partitions, one small group.
    from millrace.operators.metrics import descending_running_sums
    rows = [("a", float(s), s % 3, 1) for s in range(200)] + [("b", 1.0, 5, 0), ("b", 0.5, 1, 2)]
    df = spark.createDataFrame(rows, "g string, s double, x long, y long")
    got = {(r["g"], r["s"]): (r["_cum_x"], r["_cum_y"], r["_total_x"])
           for r in descending_running_sums(df, ["g"], "s", ["x", "y"], partitions=5).collect()}
    for g in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1])
        cx = cy = 0
        total = sum(r[2] for r in mine)
        for r in mine:
            cx, cy = cx + r[2], cy + r[3]
            assert got[(g, r[1])] == (cx, cy, total)


def test_expand_ages_across_chunks(spark):
    # Made-up people: ages straddling the chunk size.
    ppl = spark.createDataFrame([(1, "a", 7), (2, "b", 10), (3, "c", 0)], "rec_id bigint, name string, age int")
    got = sorted((r["rec_id"], r["i"], r["tag"]) for r in people.expand_ages(ppl, chunk=3).collect())
    want = sorted((rid, i, f"tag{n}:{i}") for rid, n in ((1, 7), (2, 10)) for i in range(n))
    assert got == want


def test_labeled_point_layouts(spark):
    # Made-up points in the three text layouts.
    lines = spark.createDataFrame([(1, "1,0.5 2"), (2, "0,1,2"), (3, "1 3 4"), (4, "1,2 x")], "point_id bigint, line string")
    space = {r["point_id"]: r["features"] for r in records.load_labeled_points(lines, 2, "point_id").rows.collect()}
    comma = {r["point_id"]: r["features"] for r in records.load_labeled_points(lines, 2, "point_id", feature_sep=",").rows.collect()}
    blank = {r["point_id"]: r["features"] for r in records.load_labeled_points(lines, 2, "point_id", label_sep=" ").rows.collect()}
    assert space == {1: [0.5, 2.0]} and comma == {2: [1.0, 2.0]} and blank == {3: [3.0, 4.0]}


def test_cohort_overlap_by_month_edges(spark):
    # Made-up cells: January looks back to December; March has rows but no ids;
    # a key without a six-digit month is ignored.
    import datetime as dt
    t = dt.datetime(2014, 1, 5)
    schema = "row_key string, family string, qualifier string, value binary, written_at timestamp"
    vas = spark.createDataFrame(
        [("201401a", "cf", "SERV_I", b"x", t), ("201401b", "cf", "SERV_I", b"y", t), ("201402c", "cf", "SERV_I", b"x", t),
         ("201403d", "cf", "FEE", b"1", t), ("2014-1e", "cf", "SERV_I", b"x", t)], schema)
    subs = spark.createDataFrame(
        [("201312p", "cf", "SERV_ID", b"x", t), ("201401q", "cf", "SERV_ID", b"z", t)], schema)
    got = {r["month"]: (r["ids"], r["common"]) for r in
           wide.cohort_overlap_by_month(vas, subs, ("cf", "SERV_I"), ("cf", "SERV_ID")).collect()}
    assert got == {"201401": (2, 1), "201402": (1, 0), "201403": (0, 0)}


def test_lines_containing_needles_with_quotes_and_backslashes(spark):
    # Made-up lines and needles holding SQL quote and escape characters.
    df = spark.createDataFrame([("it's",), ("a\\b",), ("plain",)], "value string")
    got = {r["needle"]: r["n"] for r in text.lines_containing(df, ["it's", "\\", "'"]).collect()}
    assert got == {"it's": 1, "\\": 1, "'": 1}


def test_sums_by_position_of_uneven_vectors(spark):
    rows = [([1.0, 2.0],), ([],), (None,), ([4.0, None, None],), ([0.5],)]
    table = spark.createDataFrame(rows, "v array<double>").repartition(3)
    assert sorted(map(tuple, sum_by_position(table, "v").collect())) == [(0, 5.5), (1, 2.0), (2, None)]
    assert sum_by_position(table.where("false"), "v").isEmpty()

"""Phrases, conversation repair and packing against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from millrace.llm import packing, phrases, queries, repair
from tests.llm.test_operators import documents, prose


def plain_phrases(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    kept = []
    for (lang, words), a in found.items():
        if any(other == lang and words in (longer[:-1], longer[1:]) and 100 * f >= 50 * a for (other, longer), f in found.items() if len(longer) > len(words)):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        kept.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((k for k in kept if k[0] == lang), key=lambda k: (-k[6], -k[2], k[1].encode()))
        ranked += [(k[0], i, *k[1:]) for i, k in enumerate(own[:best], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("shards, best", [(1, 2000), (2, 2000), (5, 7)])
def test_phrases(spark, monkeypatch, shards, best):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 3000)
    rng = random.Random(1)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x1c", " \u00a0 "]
    rows = [("".join(w + rng.choice(marks) for w in prose(i, rng.randrange(90)).split()), rng.choice(["en", "de", None])) for i in range(120)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), ("THE SAME text again. " * 30, "en"), ("the same text again", "en"), ("a a a a a a a a a a a a a a", "de")] * 2
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit(1)).withColumn("key", F.lit(1))
    got = phrases.mine_phrases(docs, least=10, best=best, shards=shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_phrases(rows, 10, best)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 10
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


class OneTask:
    """Stands for a table whose rows are all in one task, which runs in this process."""

    def __init__(self, rows):
        self.rows = rows
        self.sparkSession = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value)))

    def mapInArrow(self, run, schema):
        return run(iter([self.rows]))


def test_tasks_hold_and_send_little_at_once(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 200_000, 1000)) for _ in range(1000)]
    docs = OneTask(pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)}))
    often = np.zeros((phrases.LONGEST - 1, 1 << phrases.PLACE_BITS), np.uint8)
    everywhere = np.full(1 << phrases.NAME_BITS - 3, 255, np.uint8)
    monkeypatch.setattr(phrases, "marked_places", lambda frequent, bits: [(1, 0, everywhere)])
    for step, total in ((lambda: phrases.count_shard(docs, 0, 1, often), 2_997_000), (lambda: phrases.name_phrases(docs, None), 1_000_000)):
        sent = step()
        tracemalloc.start()
        found = rows = most = 0
        for batch in sent:
            found, rows, most = found + pc.sum(batch.column("n")).as_py(), rows + batch.num_rows, max(most, batch.num_rows)
        peak = tracemalloc.get_traced_memory()[1] / 1e6
        tracemalloc.stop()
        assert found == total and rows > 190_000
        assert most <= 50_000 and peak < 110


def test_known_phrases_are_named_once_until_too_many(monkeypatch):
    monkeypatch.setattr(phrases, "KNOWN", 4)
    known = np.zeros(0, np.uint64)
    for keys, new, then in (([3, 7], [3, 7], [3, 7]), ([1, 3, 9], [1, 9], [1, 3, 7, 9]), ([], [], []), ([7], [7], [7])):
        keys = np.array(keys, np.uint64)
        found, at, known = phrases.unknown(keys, keys.astype(np.int64) * 2, known)
        assert (found.tolist(), at.tolist(), known.tolist()) == (new, [2 * k for k in new], then)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 + 7, 10**13 + 11, 3 * 10**13), (10, 10, 10), (3, 7, 9)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(phrases.score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[0] for r in got] == [1_000_000 * a * a // (x * y) for a, x, y in rows]


def plain_repair(initials, found):
    """The cheapest edits, by trying all of them with up to four insertions."""
    best = None
    choices = [[("D", "")] if f in ("blank", "duplicate") else [("D", ""), ("K", i), ("R", "u"), ("R", "a")] for i, f in zip(initials, found)]
    for picked in product(*choices):
        for gaps in product(range(3), repeat=len(initials) + 1):
            if sum(gaps) > 4:
                continue
            for new in product("ua", repeat=sum(gaps)):
                new, audit, roles = list(new), "", ""
                for i, n in enumerate(gaps):
                    audit, roles = audit + "I" * n, roles + "".join(new.pop() for _ in range(n))
                    if i < len(picked):
                        audit, roles = audit + picked[i][0], roles + picked[i][1]
                if re.fullmatch("(s?(ua)+)?", roles):
                    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in audit) + sum(f == "truncated" and p[0] != "D" for f, p in zip(found, picked))
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(150):
        n = rng.randrange(5)
        initials = [rng.choice("uuaast ") for _ in range(n)]
        found = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert repair.lightest_repair(initials, found) == plain_repair(initials, found), (initials, found)
    long = ["s", *"ua" * 20_000, *"u" * 3, *"ua" * 20_000]
    assert repair.lightest_repair(long, [""] * len(long))[0] == 4


def test_conversation_repair(spark):
    # Made-up turns with faults.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Yes"), (1, 3, "assistant", "Yes"), (2, None, None, "x."), (2, 5, "user", None),
            (3, 2, "assistant", "B."), (3, 1, "user", "A."), (None, 1, "user", "A."), (5, 1, "user", "\n\t "), (6, 1, "user", "Only.\u00a0")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("given", F.lit(1))
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6, None)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_conversations(turns, ids).collect()}
    facts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert facts == {1: (1, 0, 1, 1, 1, 4, "KKKD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 0, ""),
                     5: (0, 1, 0, 0, 0, 3, "D"), 6: (0, 0, 0, 1, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    assert [tuple(t) for t in got[None].repaired] == [("user", "A."), ("assistant", "")]
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Yes")]
    assert repair.repair_conversations(turns.limit(0), ids.limit(0)).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, "one", prose(1, 3000), prose(2, 100), "<|endoftext|>", prose(2, 100)]
    docs = documents(spark, [*enumerate(texts), (None, "x y")]).withColumn("length", F.lit("x"))
    rows = packing.pack_documents(docs, queries.read_vocabulary(), 1, longest=1024).collect()
    library = Tokenizer.from_file(path)
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.offset == 0 for r in rows)
    for i, text in [*enumerate(texts), (None, "x y")]:
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in own for x in r.token_ids] == expected
        for r in own:
            assert r.length == len(r.token_ids) <= 1024 and r.length & (r.length - 1) == 0 and r.doc_tokens == len(expected)
            assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) and expected[r.start:r.start + r.length] == r.token_ids
    assert packing.binary_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    assert packing.pack_documents(docs.limit(0), queries.read_vocabulary(), 1).count() == 0

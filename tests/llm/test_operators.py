"""Each corpus operator against a plain version, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import bpe, chat, decontaminate, dedup, extract, fingerprints, language_model, licenses, pii, quality, queries, simhash

WORDS = [a + b for a in ("ba", "ko", "ti", "lu", "se", "ra") for b in ("n", "st", "m", "lo", "é")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, schema="doc_id int, text string, id int, row int"):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 0, 0) for i, t in texts], schema)


def test_extraction(spark):
    # Made-up pages.
    article = "<article><h1>A &amp; B</h1><p>One<br>two\n three <b>fo</b>ur.</p><div class='comments'><p>I disagree with all of it.</p></div></article>"
    page = f"<html><body><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy this now</div>{article}<footer>&copy; me</footer></body></html>"
    plain = "<body><ul><li><a>Home</a><li><a>News</a></ul><p>" + prose(1, 60) + "</p><p>" + prose(2, 50) + "</p><p><a>More</a></p></body>"
    rows = [(1, page, 1), (2, None, 1), (3, "", 1), (4, plain, 1), (4, plain, 1), (None, "<p", 1)]
    got = extract.extract_text(spark.createDataFrame(rows, "page_id int, html string, text int"), ("page_id",)).collect()
    texts = [(r.page_id, r.text) for r in got]
    whole = prose(1, 60) + " " + prose(2, 50)
    assert texts == [(1, "A & B One two three four."), (2, ""), (3, ""), (4, whole), (4, whole), (None, "")]
    assert all(r.n_chars == len(r.text) for r in got)


def test_articles_in_elements_named_like_furniture():
    # Made-up pages.
    text, short = prose(1, 60), prose(2, 15)
    for name in ("no-sidebar", "content-sidebar-wrap", "has-comments"):
        assert extract.main_texts([f"<body><div class='{name}'><p>{text}</p><p>{text}</p></div></body>"]) == [f"{text} {text}"]
    for tag in ("article", "main"):
        assert extract.main_texts([f"<body><div class='sidebar right'><p>{short}</p><{tag}>One.</{tag}></div></body>"]) == ["One."]
    comment = f"<div id='comments'><article class='comment-body'><p>{short}</p></article></div>"
    page = f"<main>One.{comment}</main>{comment}<div class='site-footer'><p>{short}</p></div>"
    assert extract.main_texts([page]) == ["One."]
    assert [place for *_, place in extract.blocks(page)] == [extract.ARTICLE] + [extract.FURNITURE] * 3


@pytest.mark.parametrize("after", ["", "<p>Read more</p>", "<p><a href='/'>Next</a></p>", f"<p>{prose(3, 60)}</p>"])
@pytest.mark.parametrize("furniture", [
    "<div class='comments'><p>{}</p></div>", "<footer><p>{}</p></footer>", "<aside>{}</aside>", "<div class='cookie notice'>{}</div>",
    "<form><p>{}</p></form>", "<nav>{}</nav>", "<section role='complementary' class='sidebar'><p>{}</p></section>"])
def test_long_furniture_is_left_out_whatever_follows(furniture, after):
    # Made-up pages.
    article = f"<article><h1>Title</h1><p>{prose(1, 70)}</p><p>{prose(2, 50)}</p></article>"
    for size in (12, 45, 50, 400):
        text = extract.main_texts([f"<body>{article}{furniture.format(prose(9, size))}<div>{after}</div></body>"])[0]
        assert text.startswith(f"Title {prose(1, 70)} {prose(2, 50)}") and prose(9, size) not in text


def test_short_articles_in_elements_named_content():
    # Made-up pages.
    for name in ("content", "post-content", "article-body", "main content"):
        page = f"<body><ul><li><a>Home</a></ul><div class='{name}'><p>One two.</p><p>Three.</p><form>Your name</form></div><footer>Me</footer></body>"
        assert extract.main_texts([page]) == ["One two. Three."]


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_contamination(spark, monkeypatch, broadcast):
    monkeypatch.setattr(fingerprints, "BROADCAST_ROWS", broadcast)
    item, short = prose(5, 30), "Only four WORDS here"
    docs = [(1, prose(6, 50) + " " + item.upper().replace("É", "é") + " " + prose(7, 50)), (2, prose(8, 80)), (3, None), (4, ""), (4, ""),
            (None, "x, only four, words here y"), (5, item[: len(item) // 3]), (5, "a " * 300)]
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (None, "a " * 20)], "item_id int, text string")
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall

    def low(t):
        return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")

    expected = []
    for i, text in docs:
        words, hit, items = found(low(text)), set(), []
        for name, other in (("1", item), ("2", short), (None, "a " * 20)):
            there = found(low(other))
            n = min(13, len(there))
            runs = {tuple(there[j : j + n]) for j in range(len(there) - n + 1)}
            own = {k for j in range(len(words) - n + 1) if tuple(words[j : j + n]) in runs for k in range(j, j + n)}
            hit |= own
            items += [name] if own and name else []
        expected.append((str(i), len(words), len(hit), items, bool(hit) and 20 * len(hit) >= len(words)))
    got = decontaminate.find_contamination(documents(spark, docs), bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items, r.contaminated) for r in got) == sorted(expected)
    assert decontaminate.find_contamination(documents(spark, docs), bench.limit(0)).where("n_hit > 0").count() == 0


def test_items_that_share_a_phrase(spark):
    phrase = prose(11, 10)
    items = [(i, f"{prose(100 + i, 8)} {phrase} {prose(200 + i, 8)}") for i in range(60)]
    docs = [(i, f"{prose(300 + i, 30)} {items[i][1]} {prose(400 + i, 30)}") for i in range(20)] + [(90, f"{prose(500, 30)} {phrase} {prose(501, 30)}")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: (r.items, r.n_hit) for r in decontaminate.find_contamination(documents(spark, docs), bench).collect()}
    assert got == {i: ([str(i)], 26) for i in range(20)} | {90: ([], 0)}


@pytest.mark.parametrize("chunk", [8 << 20, 2000])
def test_language_model(spark, monkeypatch, chunk):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk)
    texts = [prose(i % 30, 60) for i in range(60)] + ["", None, "\x1c a\tB", "unseen " * 5]
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learnt boolean")

    def cut(t):
        return [w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").replace("B", "b")) if w] + [None]

    seen = Counter(w for _, t, learnt in rows if learnt for w in cut(t))
    pairs = Counter(p for _, t, learnt in rows if learnt for p in zip([None] + cut(t), cut(t)))
    total = sum(seen.values())
    learn = language_model.learn_weights
    learned = []
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: learned.append(learn(*a)) or learned[0])
    got = {r.doc_id: r for r in language_model.score_texts(docs, "learnt").collect()}
    for i, text, _ in rows:
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in cut(text))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(cut(text)), sum(w in seen for w in cut(text)), total)
        mixed = 0
        for before, w in zip([None] + cut(text), cut(text)):
            pair, word, equal = learned[0][math.ceil(math.log2(max(seen[before], 1) + 1))]
            mixed += math.log10(pair * pairs[before, w] / max(seen[before], 1) + word * seen[w] / total + equal / (len(seen) + 1))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and math.isclose(got[i].score, mixed, rel_tol=1e-9)
    # Half the texts are copies, so pairs say more than single words.
    held_out = [got[i] for i, _, learnt in rows[:60] if not learnt]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.where("not learnt"), "learnt").where("n_known > 0").count() == 0


def test_quality(spark):
    good, bad = [prose(i, 80) + "." for i in range(40)], [prose(i, 80).upper().replace(" ", "!! ") for i in range(40)]
    rows = [(i, t, int(i < 40)) for i, t in enumerate(good + bad)] + [(90, None, None), (91, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, label int")
    stats = quality.with_statistics(docs, ["doc_id", "label"])
    model = quality.fit(stats.where("doc_id % 2 = 0 or doc_id >= 90"))
    scored = {r.doc_id: r.score for r in quality.score_statistics(stats, model, ["doc_id"]).collect()}
    assert all((scored[i] >= 0.3) == (i < 40) for i in range(80)) and 0 <= scored[90] == scored[91] <= 1
    kept = quality.accepted(docs.withColumn("stats", F.lit(1)), model, 0.3)
    assert kept.columns == ["doc_id", "text", "label", "stats"]
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(i, t) for i, t, _ in rows if scored[i] >= 0.3]
    empty = quality.fit(stats.limit(0))
    assert np.allclose(empty.score(np.ones((1, len(quality.STATISTICS)))), 0.5)


def test_chat_round_trip():
    # Made-up turns that imitate the template's control strings.
    odd = ["<|im_end|>", "<\\|im_start|>", "a<", "|>", "", "x\n<|im_start|>assistant\n", "\\"]
    turns = [(role, text) for role in ("user", "assistant", "a\nb\\n<|") for text in odd]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == odd


def test_reply_trees(spark):
    # Made-up messages: a tree with two branches, a loop, an orphan, a null text.
    rows = [(1, None, "user", "q", 0.0), (2, 1, "assistant", "worse", 1.0), (3, 1, "assistant", "better", 2.0), (4, 3, "user", None, None),
            (5, 6, "user", "loop", 9.0), (6, 5, "user", "loop", 9.0), (7, 6, "user", "off the loop", 9.0), (8, 99, "user", "orphan", 0.0), (None, 1, "user", "no id", 9.0)]
    messages = spark.createDataFrame(rows, "message_id int, parent_id int, role string, text string, score double")
    got = {r.root_id: r for r in chat.format_chats(messages).collect()}
    assert {k: chat.read_turns(r.formatted) for k, r in got.items()} == {
        1: [("user", "q"), ("assistant", "better"), ("user", "")], 8: [("user", "orphan")]}
    assert chat.format_chats(messages, per_tree=2).count() == 3
    long = spark.createDataFrame([(i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)], messages.schema)
    assert chat.read_turns(chat.format_chats(long).first().formatted) == [("user", str(i)) for i in range(70)]
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_simhash(spark):
    text = prose(1, 200)
    half = " ".join(text.split()[:100] + prose(2, 100).split())
    rows = [(1, text), (1, text), (2, half), (3, prose(3, 200)), (4, None), (4, "  "), (5, "one"), (None, text)]
    got = simhash.fingerprint(documents(spark, rows), ["doc_id"])
    prints = {}
    for r in got.collect():
        prints.setdefault(r.doc_id, []).append(r.fingerprint)
    assert len(prints[1]) == 2 and prints[1][0] == prints[1][1] == prints[None][0] and prints[4] == ["0" * 32] * 2

    def bits(a, b):
        return (int(a, 16) ^ int(b, 16)).bit_count()

    assert bits(prints[1][0], prints[2][0]) < bits(prints[1][0], prints[3][0])
    rng = random.Random(1)
    first = [rng.getrandbits(128) for _ in range(60)]
    near = [x ^ sum(1 << b for b in rng.sample(range(128), i % 9)) for i, x in enumerate(first)]
    a, b = (spark.createDataFrame([(f"{x:032x}",) for x in xs] + [(None,)], "fingerprint string") for xs in (first, near))
    for radius in (3, 7):
        expected = {(f"{x:032x}", f"{y:032x}") for x in first for y in near if 0 < (x ^ y).bit_count() <= radius}
        found = [(r["query"], r["found"]) for r in simhash.find_near(a, b, radius).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_licenses(spark, monkeypatch, broadcast):
    monkeypatch.setattr(fingerprints, "BROADCAST_ROWS", broadcast)
    granted = next(t for _, t, _ in licenses.NOTICES if t.startswith("Permission is hereby"))
    rows = [(1, prose(1, 40) + ". Released under the MIT License. " + prose(2, 40)), (2, "licensed under the Apache license version 2.0"),
            (3, "the license under which it was released"), (4, None), (5, ""), (6, granted.replace("charge", "cost")), (7, "Licensed under CC BY-NC 4.0."), (7, "Licensed under CC BY-NC 4.0.")]
    got = licenses.scan_licenses(documents(spark, rows), licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "Apache-2.0"), (6, "MIT"), (7, "CC-BY-NC-4.0")]


def test_similar_licenses_are_told_apart(spark):
    header = "it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    expected = {header.format(*x): name for x, name in {
        ("General", "2"): "GPL-2.0", ("General", "3"): "GPL-3.0", ("Lesser General", "2.1"): "LGPL-2.1", ("Lesser General", "3"): "LGPL-3.0", ("Affero General", "3"): "AGPL-3.0"}.items()}
    expected["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."] = "CC-BY-NC-SA-4.0"
    expected["This work is licensed under the GNU General Public License, version 2."] = "GPL-2.0"
    rows = [(i, f"{prose(i, 30)}. {text} {prose(i + 50, 30)}") for i, text in enumerate(expected)]
    got = licenses.scan_licenses(documents(spark, rows), licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(expected.values()))


def test_license_notices_with_changed_words(spark):
    """Against the share of shingles that each text has of each notice, one changed or added word at a time."""
    found = re.compile(r"[a-z0-9]+").findall

    def runs(text):
        words = found(text.lower())
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}

    rows, expected = [], set()
    for name, text, phrases in licenses.NOTICES:
        words = text.split()
        if phrases or len(words) < 15:
            continue
        for at in range(0, len(words), 3):
            for changed in (words[:at] + ["zebra"] + words[at + 1 :], words[:at] + ["zebra"] + words[at:]):
                share = len(runs(text) & runs(" ".join(changed))) / len(runs(text))
                if share >= 0.8:
                    expected.add((len(rows), name, round(share, 9), 1))
                rows.append((len(rows), f"{prose(len(rows), 20)} {' '.join(changed)} {prose(1, 20)}"))
    got = licenses.scan_licenses(documents(spark, rows), licenses.notices(spark)).collect()
    assert {(r.doc_id, r.license, round(r.containment, 9), r.places) for r in got} == expected and len(expected) > 50


def test_openings_of_license_texts(spark):
    texts = {
        "Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\nPUBLIC LICENSE (\"AGREEMENT\").": "EPL-2.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n": "GPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "LGPL-2.1",
        "Apache License\n Version 2.0, January 2004\n http": "Apache-2.0", "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "GPL-2.0"}
    got = licenses.scan_licenses(documents(spark, list(enumerate(texts))), licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license, r.places) for r in got) == [(i, name, 1) for i, name in enumerate(texts.values())]


def test_near_duplicates(spark):
    words = prose(1, 300).split()
    edited = words[:100] + ["changed"] + words[101:]
    other = prose(4, 300)
    texts = [" ".join(words), " ".join(edited), " ".join(words).upper() + "!", other, None, "", "short text", "Short, text", "?!", "?!", " ".join(words[:120]) + " " + prose(9, 180)]
    got = {r.doc_id: (r.class_id, r.class_size) for r in dedup.find_duplicates(documents(spark, enumerate(texts))).collect()}
    assert got == {0: (0, 3), 1: (0, 3), 2: (0, 3), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 2), 9: (8, 2), 10: (10, 1)}
    assert dedup.find_duplicates(documents(spark, enumerate(texts)).limit(0)).count() == 0


def test_near_duplicates_of_texts_far_from_the_central_one(spark):
    # Made-up edits: 40 texts differ from one original in two ways each, and some have a near copy of their own.
    rng, original, texts = random.Random(2), prose(1, 300).split(), []
    for i in range(40):
        words = list(original)
        for at in rng.sample(range(0, 300, 6), 9 + i % 6):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words))
        if i % 4 == 0:
            texts.append(" ".join(words[:290]) + " and more")
    docs = documents(spark, enumerate(texts))
    idf = dedup.rarities(dedup.document_frequencies(docs, "text"))
    sets = [(s, dedup.weights(s, n, idf)) for s, n, _ in dedup.shingles(pa.array(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if dedup.similarity(sets[i], sets[j]) >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r.class_id for r in dedup.find_duplicates(docs).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < len(texts)


def test_sampling_follows_the_similarity():
    idf = np.ones(1 << dedup.SLOT_BITS, np.float32)
    a, b = " ".join(map(str, range(1000))), " ".join(map(str, range(200, 1200)))
    sets = list(dedup.shingles(pa.array([a, b])))
    weighed = [(s, dedup.weights(s, n, idf)) for s, n, _ in sets]
    exact = dedup.similarity(*weighed)
    assert math.isclose(exact, 796 / 1196)
    found, levels = np.concatenate([s for s, _ in weighed]), np.full(sum(len(s) for s, _ in weighed), 2)
    rows, dedup.ROWS = dedup.ROWS, 1
    try:
        equal = []
        for shift in range(40):
            keys = dedup.band_keys(found * np.uint64(2 * shift + 1), levels, np.array([0, len(sets[0][0])]))
            equal.append((keys[0] == keys[1]).mean())
    finally:
        dedup.ROWS = rows
    assert abs(np.mean(equal) - exact) < 0.08


def traced_peak(action):
    """The most bytes of Python objects and numpy arrays that ``action`` held at once."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_of_compared_pairs_does_not_grow_with_the_batch():
    def compare(n):
        left, right = ([" ".join(str(i * k + side * (k > 150) * 10**6) for k in range(300)) for i in range(n)] for side in (0, 1))
        ids = [str(i) for i in range(n)]
        batch = pa.record_batch([ids, left, right], ["a", "text_a", "text_b"])
        same = pa.record_batch([["same"], left[:1], left[:1]], ["a", "text_a", "text_b"])
        near = []
        idf = np.ones(1 << dedup.SLOT_BITS, np.float32)
        peak = traced_peak(lambda: near.extend(dedup.near_pairs(iter([batch, same]), idf, 0.8)))
        assert [x for b in near for x in b.column("a").to_pylist()] == ["same"] and near[0].schema.names == ["a"]
        return peak

    assert compare(6000) < 1.5 * compare(1500)


def test_bpe_holds_no_object_for_each_word_of_a_text():
    codec, text = bpe.BytePairCodec(queries.read_vocabulary()), "some of it's words " * 50_000
    codec.encode([text[:100]])
    assert traced_peak(lambda: codec.encode([text])) < 25 * len(text)


def test_bpe_cuts_plain_texts_as_the_tokenizers_library():
    from tokenizers import Tokenizer

    rng = random.Random(11)
    # Made-up texts of endings, apostrophes and white space that meet in every way, also across texts.
    parts = ["'", "s", "ll", "re", "e", "l", " ", "  ", "\n", "\u00e9", "1", "!", "'s", "a", ""]
    texts = ["".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(5000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert bpe.BytePairCodec(queries.read_vocabulary()).encode(texts) == expected


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    rng = random.Random(3)
    # Made-up texts with the vocabulary's special token, odd spaces and characters of several bytes.
    texts = ["", "<|endoftext|>a<|endoftext|>", "a" * 3000, "  x\x1c\x85 y \n\n", prose(1, 300), "\U0001f600 don't I'LL"]
    texts += ["".join(rng.choice("ab \n\t'sé1!​́字<|>") for _ in range(40)) for _ in range(300)]
    texts += ["".join(rng.choice("ab1! \n\t\r'sllé×ɏ²") for _ in range(40)) for _ in range(300)]
    library, codec = Tokenizer.from_file(path), bpe.BytePairCodec(content)
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert codec.encode(texts) == expected
    assert [codec.decode(ids) for ids in expected] == texts
    got = bpe.encode_texts(documents(spark, [(None, None), (1, texts[4]), (1, texts[4])]), content, with_ids=True).collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 0), (1, len(expected[4]) // 4), (1, len(expected[4]) // 4)]


def test_personal_data(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    texts = ["a@b.c_d@e.f x@y.z@q.w mail@x", "1.2.3.4.5 999.1.1.1 4111 1111 1111 1111 4111111111111112", "\U0001f600 +1 (336) 555-3810, +44 1 2", None, "",
             "mail: a@b.cd", "mail: c@b.cd", "mail: d@e.fg", "mail: joe9 at home", "9" * 5000, "Card 4111 1111 1111 1111."]
    got = {r.doc_id: r for r in pii.find_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", pii.span_list(F.col("base")).alias("base"), pii.span_list(F.col("found")).alias("found")).collect()}
    assert [got[i].base for i in range(5)] == [
        "email:0:5,email:5:11,email:12:17", "ip:0:7", "phone:2:19", "", ""]
    assert got[10].base == "card:5:24"
    assert got[8].base == "" and got[8].found == "email:6:10" and got[9].found == ""
    clean = pii.find_personal_data(documents(spark, enumerate(texts)), ("doc_id", "text")).select("doc_id", pii.redact(F.col("text"), F.col("found")).alias("text"))
    cleaned = {r.doc_id: r.text for r in clean.collect()}
    assert cleaned[2] == "\U0001f600 <phone>, +44 1 2" and cleaned[3] is None and cleaned[8] == "mail: <email> at home"


def test_personal_data_with_spaces_and_after_plain_words(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    seeds = [f"{words} +1 336 555 38{i}0" for i in range(4) for words in ("Phone:", "Tel:", "you can call")]
    seeds += [f"please write to a{i}@b.cd" for i in range(4)]
    texts = ["phone: 555 123 4567 at noon", "Tel: (020) 7946 0958.", "then call 555 123 4567, or call 3 people", "write to joe@home today", "phone: 555 123 1.2.3.4"]
    docs = documents(spark, enumerate(texts + seeds))
    clean = pii.find_personal_data(docs, ("doc_id", "text")).select("doc_id", pii.redact(F.col("text"), F.col("found")).alias("text"))
    cleaned = {r.doc_id: r.text for r in clean.collect()}
    assert [cleaned[i] for i in range(5)] == [
        "phone: <phone> at noon", "Tel: <phone>.", "then call <phone>, or call 3 people", "write to <email> today", "phone: <phone> <ip>"]


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; none belongs to anyone.
    rng = random.Random(8)
    parts = ["a.b@c-d.ef", "x@y", "@", ".", "1.2.3.4", "999.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (336) 555-3810", "+44", " ", " ", ",", "7", "é", "\U0001f600", "mail", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, value):
        digits = [int(d) for d in re.sub("[^0-9]", "", value)]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    got = {r.doc_id: r.base for r in pii.find_personal_data(documents(spark, enumerate(texts))).select("doc_id", pii.span_list(F.col("base")).alias("base")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m[0])), text


def test_texts_left_out_by_their_characters_have_no_matches(spark):
    # Made-up addresses, numbers and labels; none belongs to anyone.
    rng = random.Random(9)
    parts = ["a.b@c-d.ef", "@", ".", "1.2.3.4", "4111 1111", "+1 (336) 555-3810", "(020) 7946", "((", "+", " ", " ", " ", ",", "7", "x7", "é", "\U0001f600", "call", "mail: ", "ip =", "#", "-", "\n"]
    texts = [None, "", *("".join(rng.choice(parts[rng.randrange(2) * 3:]) for _ in range(rng.randrange(25))) for _ in range(600))]
    text = F.col("text")
    pairs = {k: (pii.spans(text, p), pii.spans(text, p, pii.MARKS[k])) for k, p in pii.PATTERNS.items()}
    pairs |= {"label": (pii.spans(text, pii.LABELLED), pii.spans(text, pii.LABELLED, pii.LABEL_MARKS)), "none": (pii.spans(text, pii.UNLABELLED), pii.unlabelled_spans(text))}
    got = documents(spark, enumerate(texts)).select(
        "text", *[every.eqNullSafe(some).alias(k) for k, (every, some) in pairs.items()], F.size(pairs["none"][1]).alias("n")).collect()
    assert [r for r in got if not all(r[k] for k in pairs)] == []
    assert sum(r.n > 0 and "@" not in r.text for r in got if r.text) > 50


def test_personal_data_in_long_odd_texts(spark):
    # Made-up texts on which a pattern could recurse or start again at every character.
    texts = ["a@b" + ".c" * 50_000, "x" * 80_000, "a-" * 50_000, " ".join(f"a{i}@b.cd" for i in range(8_000)), "+1" + "(" * 50_000, "--mail=joe9"]
    got = pii.find_personal_data(documents(spark, enumerate(texts))).select("doc_id", F.size("base").alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {0: 1, 1: 0, 2: 0, 3: 8_000, 4: 0, 5: 0}

"""Personal data in texts: patterns for common kinds, and more by their labels.

Matches of the fixed patterns are seeds. The labels before them ("mail:", "ip =")
and the one to three words before them ("write to") are lexical patterns, scored by
how often they introduce known values of one kind, and values are scored by the
labels that introduce them, in turns. Values of high-scored labels that no fixed
pattern matches are found that way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.fingerprints import row_key, small_side
from millrace.session import checkpoint_root, run_folder

KINDS = ("email", "ip", "card", "phone")
#: What a match of each kind looks like. A match starts where a run of its characters
#: starts or the last match ended, so a long run is read only once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters of which every match has one (none: any text may have matches). Texts without them are not searched.
MARKS = {"email": "@", "ip": "", "card": "", "phone": "+"}
LABEL_MARKS = ":=#"
#: A character of a value without spaces.
SOLID = r"[^\s\"'()<>,;]"
#: A number with all its groups of digits, up to an address that begins after a space.
DIGITS = r"(?:\([0-9]++\)|[0-9]++)"
ADDRESS = r"[0-9]++(?:\.[0-9]++){3}|[A-Za-z0-9._%+-]++@"
NUMBER = rf"\+?{DIGITS}(?:(?:[./-]|\x20(?:-\x20)?(?!{ADDRESS}))?{DIGITS})*+"
#: A label, its mark, and the value it introduces. A bracket before it is part of it if it holds only its first digits.
#: Labels begin where a run of their characters does, so that a long run is read only once.
LABEL = r"(?<![\p{L}\p{N}_-])[_-]{0,2}+\p{L}[\p{L}\p{N}_-]*+\x20?[:=#]\x20?(?:[\"'<]|\((?![0-9]++\)[\x20.-]?[0-9]))?"
LABELLED = rf"{LABEL}(?:{NUMBER}{SOLID}*+|{SOLID}++)"
#: Numbers and runs with an "@", which plain words may introduce.
UNLABELLED = rf"(?<!{SOLID})(?:{NUMBER}{SOLID}*+|[^\s\"'()<>,;@]*+@{SOLID}*+)"
#: The same in texts without an "@", where only digits and what may precede them begin a match.
UNLABELLED_NUMBER = rf"(?=[+(0-9])(?<!{SOLID}){NUMBER}{SOLID}*+"
#: Up to three words at the end of a text, read backwards.
LAST_WORDS = r"^[\s\"'(<]*+([\p{L}\p{N}_-]*\p{L}(?:\s++[\p{L}\p{N}_-]*\p{L}){0,2})(?![\p{L}\p{N}_-])"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.substring(F.when(i % 2 == F.length(digits) % 2, digits).otherwise(doubled), i, F.lit(1)).cast("int"),
    )
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans(text: Column, pattern: str, marks: str = "") -> Column:
    """All matches of ``pattern`` with their code points and the text since the one
    before: array of (start, end, value, gap). If ``marks`` are given, every match has
    one of these characters."""
    kind = "array<struct<start:int,end:int,value:string,gap:string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def add(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        new = F.array(F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"), piece["gap"].alias("gap")))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], new)).alias("spans"))

    def append(acc: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (acc["at"] + s["start"]).alias("start"), (acc["at"] + s["end"]).alias("end"), s["value"].alias("value"), s["gap"].alias("gap")))
        return F.struct((acc["at"] + block["at"]).alias("at"), F.concat(acc["blocks"], F.array(moved)).alias("blocks"))

    def place(pieces: Column) -> Column:
        # Within blocks first, as each step copies the matches placed before.
        width = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.size(pieces) - 1, width), lambda i: F.aggregate(F.slice(pieces, i + 1, width), start, add))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("blocks")), append, lambda acc: F.flatten(acc["blocks"]))

    # As a variable of a function, the pieces are cut once.
    listed = F.get(F.transform(F.array(pieces), place), 0)
    # Looking for a character is much cheaper than trying a pattern at every place.
    marked = reduce(or_, [text.contains(mark) for mark in marks]) if marks else F.lit(True)
    return F.when(marked & text.rlike(pattern), listed).otherwise(F.array().cast(kind))


def unlabelled_spans(text: Column) -> Column:
    """All matches of ``UNLABELLED``, as ``spans`` gives them."""
    return F.when(text.contains("@"), spans(text, UNLABELLED)).otherwise(spans(text, UNLABELLED_NUMBER))


def base_spans(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with one array of valid matches for each kind."""
    found = docs.select("*", *[spans(F.col(text), PATTERNS[k], MARKS[k]).alias(f"_{k}") for k in KINDS])

    def valid(kind: str) -> Column:
        return F.filter(f"_{kind}", lambda s: is_valid(kind, s["value"]))

    return found.select(*docs.columns, *[valid(k).alias(k) for k in KINDS])


def words_before(gap: Column) -> Column:
    """The last three words of a text, or as many as directly precede its end, in lower case."""
    return F.lower(F.regexp_replace(F.reverse(F.regexp_extract(F.reverse(gap), LAST_WORDS, 1)), r"\s+", " "))


def labels_of(words: Column) -> Column:
    """The last word, the last two, and so on."""
    each = F.split(words, " ")
    return F.transform(F.sequence(F.lit(1), F.size(each)), lambda n: F.concat_ws(" ", F.slice(each, -n, n)))


def looks_like(kind: Column, value: Column) -> Column:
    """Whether a value has the rough form of its kind, valid or not."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    numeric = value.rlike(r"^[+(]?[0-9][\x20()0-9./x-]*$")
    return (
        F.when(kind == KINDS.index("email"), value.contains("@"))
        .when(kind == KINDS.index("ip"), value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"))
        .when(kind == KINDS.index("card"), numeric & digits.between(12, 19))
        .otherwise(numeric & digits.between(6, 15))
    )


def may_find(label: Column, value: Column, kind: Column) -> Column:
    """Labels with a mark introduce values of any form, plain words only those of the kind's."""
    return label.endswith(":") | looks_like(kind, value)


def label_scores(mentions: DataFrame, rounds: int, support: int) -> DataFrame:
    """Labels and kinds with a ``score``: the mean score of the values that a label
    introduces, where at least ``support`` different values of the kind are known.

    ``mentions`` has ``label``, ``value`` and ``kind`` (null: no fixed pattern matches).
    A matched value scores 1 for its kind for good; any other scores the best of its
    labels, from the round before.
    """
    edges = mentions.groupBy("label", "value").agg(F.max("kind").alias("kind")).checkpoint()
    seeds = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("label").agg(F.count("*").alias("size"))
    known, labels = seeds, None
    for _ in range(rounds):
        labels = (
            edges.select("label", "value").join(known, "value").groupBy("label", "kind")
            .agg(F.sum("score").alias("score"), F.count("*").alias("known")).where(F.col("known") >= support)
            .join(sizes, "label").select("label", "kind", (F.col("score") / F.col("size")).alias("score"))
        )
        inferred = edges.where("kind is null").select("label", "value").join(labels, "label").where(
            may_find(F.col("label"), F.col("value"), F.col("kind"))).groupBy("value", "kind").agg(F.max("score").alias("score"))
        known = seeds.union(inferred)
    return labels


def with_overlaps(texts: DataFrame) -> DataFrame:
    """The ``mentions`` of all texts, each different text once, as rows with the match
    of ``base`` that each overlaps, if any, as ``met``.

    Both are put in order by place in one pass, as comparing each mention with each
    match would take the square of their number in a long text.
    """
    def event(at: str, words: str | None, kind: str | None) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            s[at].alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            (s[words] if words else F.lit(None).cast("string")).alias("words"), (s[kind] if kind else F.lit(None).cast("int")).alias("kind"))

    events = F.concat(F.transform("mentions", event("end", "words", None)), F.transform("base", event("start", None, "kind")))
    rows = texts.where(F.size("mentions") > 0).select("_key", F.explode(events).alias("e")).select("_key", "e.*").distinct()
    # Matches of one kind do not overlap, so only the last one that starts before a mention's end can reach into it.
    order = Window.partitionBy("_key").orderBy("at", F.col("words").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = F.struct("start", "end", "value", "kind")
    last = {f"_last{k}": F.last(F.when(F.col("kind") == k, match), ignorenulls=True).over(order) for k in range(len(KINDS))}
    met = F.coalesce(*[F.when(F.col(f"{c}.end") > F.col("start"), F.col(c)) for c in last])
    return rows.withColumns(last).where("words is not null").select("_key", "words", "value", "start", "end", met.alias("met"))


def find_personal_data(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text_col: str = "text",
                       rounds: int = 3, support: int = 3, confidence: float = 0.5) -> DataFrame:
    """``columns`` of every row, with ``base``, the matches of the fixed patterns, and
    ``found``, these and the values found by their labels: arrays of ``(kind, start,
    end)``, in code points with the end exclusive, by kind (email, ip, card, phone)
    and start.

    A label finds a value if its score is at least ``confidence``, the value has a
    digit or an ``@`` and overlaps no match; after plain words it must also look like
    its kind. Null and empty texts have none. Repeated rows are searched each. Columns
    not named are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    given = docs.select(*columns, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    matched = base_spans(given, "_text").select("*", spans(F.col("_text"), LABELLED, LABEL_MARKS).alias("_labelled"), unlabelled_spans(F.col("_text")).alias("_unlabelled"))

    def placed(number: int) -> Column:
        return F.transform(KINDS[number], lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))

    def mention(words: Column, value: Column, start: Column) -> Column:
        bare = F.regexp_replace(value, r"[.!?:]+$", "")
        return F.struct(words.alias("words"), bare.alias("value"), start.alias("start"), (start + F.length(bare)).alias("end"))

    def after_label(s: Column) -> Column:
        name = F.lower(F.regexp_extract(s["value"], r"\p{L}[^\x20:=#]*", 0))
        return mention(F.concat(name, F.lit(":")), F.regexp_replace(s["value"], f"^{LABEL}", ""), s["start"] + F.length(F.regexp_extract(s["value"], f"^{LABEL}", 0)))

    def after_words(s: Column) -> Column:
        return mention(words_before(s["gap"]), s["value"], s["start"])

    likely = F.filter("_unlabelled", lambda s: s["value"].contains("@") | (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= 6))
    mentions = F.concat(F.transform("_labelled", after_label), *[F.transform(x, after_words) for x in (likely, *KINDS)])
    path = run_folder(spark, "personal_data")
    matched.select(
        *columns, row_key(F.col("_text")).alias("_key"), F.concat(*map(placed, range(len(KINDS)))).alias("base"),
        F.filter(mentions, lambda m: m["words"] != "").alias("mentions"),
    ).write.parquet(f"{path}/texts")
    stored = spark.read.parquet(f"{path}/texts")
    with_overlaps(stored).write.parquet(f"{path}/mentions")
    # A value that a fixed pattern matches in part counts as the whole match.
    labelled = spark.read.parquet(f"{path}/mentions").select(
        "_key", F.explode(labels_of(F.col("words"))).alias("label"), F.coalesce("met.value", "value").alias("value"), "start", "end", F.col("met.kind").alias("kind"))
    labels = label_scores(labelled, rounds, support).where(F.col("score") >= confidence).withColumnRenamed("kind", "new_kind").checkpoint()
    new = labelled.where(F.col("kind").isNull() & F.col("value").rlike("[0-9@]")).join(small_side(labels, labels.count()), "label").where(
        may_find(F.col("label"), F.col("value"), F.col("new_kind")))
    best = new.groupBy("_key", "start", "end").agg(F.max_by("new_kind", F.struct("score", -F.col("new_kind"))).alias("kind"))
    # Texts with the same key are the same, so copies share what is found in one.
    per_text = best.groupBy("_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    per_text = per_text.checkpoint()
    joined = stored.join(small_side(per_text, per_text.count()), "_key", "left")
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    both = F.sort_array(F.concat(base, F.coalesce("new", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return joined.select(*columns, F.sort_array(base).alias("base"), both.alias("found"))


def kind_count(found: Column, number: int) -> Column:
    """How many spans are of the kind with this number in ``KINDS``."""
    return F.size(F.filter(found, lambda s: s["kind"] == number)).cast("long")


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with each span, or run of overlapping ones, replaced by its first kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        ahead = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(ahead, F.concat(acc["out"], gap, F.get(names, s["kind"]))).otherwise(acc["out"])
        return F.struct(out.alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

    def rest(acc: Column) -> Column:
        return F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(found) > 0, F.aggregate(by_start, start, step, rest)).otherwise(text)

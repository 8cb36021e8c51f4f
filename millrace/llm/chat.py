"""Chat transcripts from reply trees.

Messages that answer one another form trees. Every path from a root to a leaf is
a conversation; the best-scored paths of each tree are written out in one text
each, with the spans that a model should learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def turns_to_replies(turns: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Plain transcripts as reply trees without branches: each row answers the one
    before it in its conversation. Equal positions are put in order by role and text."""
    place = F.row_number().over(Window.partitionBy(tree).orderBy(F.col(order), "role", "text"))
    return turns.select(tree, "role", "text", place.alias("_n")).select(
        F.struct(tree, F.col("_n").alias("n")).alias("message_id"),
        F.when(F.col("_n") > 1, F.struct(tree, (F.col("_n") - 1).alias("n"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on the ``per_tree`` best paths of every tree: ``path_id`` (the
    leaf), ``root_id``, ``message_id`` and ``above``, how many steps above the leaf.

    A message whose parent is null or missing is a root. Each round joins the paths
    with twice as long a jump towards the roots, so the rounds grow with the
    logarithm of the longest path. A path's score is the sum of its messages'
    scores (null: 0); ties go to the longer path, then to the smaller leaf id.
    Messages that only lead into a loop of replies are on no path.
    """
    checkpoint_root(messages.sparkSession)
    links = messages.where(F.col("message_id").isNotNull()).groupBy("message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")
    ).checkpoint()
    known = links.select(F.col("message_id").alias("up"))
    jumps = links.select(F.col("message_id").alias("at"), F.col("parent_id").alias("up")).join(known, "up").select("at", "up")
    leaves = known.join(jumps.select("up").distinct(), "up", "left_anti")
    steps = leaves.select(F.col("up").alias("path_id"), F.col("up").alias("message_id"), F.lit(0).cast("long").alias("above")).checkpoint()
    reach, total = 1, links.count()
    jumps = jumps.checkpoint()
    while reach < total and not jumps.isEmpty():
        further = steps.join(jumps, steps["message_id"] == jumps["at"]).select(
            "path_id", F.col("up").alias("message_id"), (F.col("above") + reach).alias("above"))
        steps = steps.union(further).checkpoint()
        onward = jumps.select(F.col("at").alias("up"), F.col("up").alias("_next"))
        jumps = jumps.join(onward, "up").select("at", F.col("_next").alias("up")).checkpoint()
        reach *= 2
    # Jumps longer than there are messages go round in a loop.
    looping = jumps.select(F.col("at").alias("path_id")).distinct() if reach >= total else None
    scored = steps.join(links, "message_id").groupBy("path_id").agg(
        F.sum("score").alias("score"), F.count("*").alias("length"), F.max_by("message_id", "above").alias("root_id"))
    if looping is not None:
        scored = scored.join(looping, "path_id", "left_anti")
    best = Window.partitionBy("root_id").orderBy(F.desc("score"), F.desc("length"), "path_id")
    chosen = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= per_tree)
    return steps.join(chosen.select("path_id", "root_id"), "path_id").select("path_id", "root_id", "message_id", "above")


def escape(text: str) -> str:
    """The text without control strings: every ``<|`` gets a backslash inside, and
    one more where there were some, so that ``unescape`` gives the same text back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for the turns (role, text), and where the assistant's texts are in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role).replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    def role(name: str) -> str:
        return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name))

    return [(role(name), unescape(text)) for name, text in TURN.findall(formatted)]


def format_chats(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row for each chosen path: ``root_id``, ``path_id``, ``formatted`` and
    ``loss_spans``, the code points that a model should learn from.

    ``messages`` has ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``
    (see ``best_paths``). A null role or text counts as empty, and rows that repeat
    a message id follow each other in their path. Other columns are not read.
    """
    paths = best_paths(messages, per_tree)
    spoken = messages.select("message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = paths.join(spoken, "message_id").groupBy("root_id", "path_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns"))
    ids = ", ".join(f"{c} {gathered.schema[c].dataType.simpleString()}" for c in ("root_id", "path_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("root_id"), batch.column("path_id"), pa.array([t for t, _ in done], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["root_id", "path_id", "formatted", "loss_spans"],
            )

    return gathered.mapInArrow(run, f"{ids}, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def read_back(chats: DataFrame, key: str) -> DataFrame:
    """What a reader of the formatted texts gets, as counts and digests to check
    exports by: ``n_turns``, ``turns_sha256`` (of role and text, each ended by a
    new line), ``loss_chars`` and ``loss_sha256`` (of all text in the loss spans,
    unescaped) and ``formatted_chars``."""
    kind = chats.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, columns, types)], names)

    names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = f"{key} {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return chats.select(F.col(key).alias("key"), "formatted", "loss_spans").mapInArrow(run, schema)

"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

A text is cut into words by the vocabulary's split pattern. Within a word, the
pair of neighbouring symbols with the lowest merge rank is merged, the leftmost
first, until no pair can be merged. Each pair has the value ``rank * size +
position``, so the least value names the pair to merge. In long words a segment
tree finds it: a merge changes three leaves and the nodes above them. Many distinct
words are columns of one array and advance together, one merge each per step.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from millrace.llm.texts import chunks, filled

#: How byte-level vocabularies cut a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Texts of ASCII and Latin letters only, whose words are found by the kinds of their bytes.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ɏ]*")
WHITE, LETTER, DIGIT, MARK = range(4)
BYTE_KIND = np.full(256, MARK, np.uint8)
BYTE_KIND[[*range(9, 14), 32]] = WHITE
BYTE_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
BYTE_KIND[48:58] = DIGIT
NO_PAIR = np.iinfo(np.int64).max
#: Distinct words whose ids a worker remembers, and symbols whose trees it holds at once.
REMEMBERED, TREE_SYMBOLS = 200_000, 1 << 17
#: Bytes of a word up to which looking at all its pairs is faster than a tree over them.
SHORT = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_words(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte of plain texts, as ``WORDS`` cuts them;
    ``first`` marks the first byte of every text."""
    kinds = BYTE_KIND[raw]
    begins = first.copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands alone, or joins the word if it is a space.
    ended = 1 + np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~first[1:])
    begins[ended - 1] = True
    begins[ended] = raw[ended - 1] != ord(" ")
    # An ending such as 's or 'll is a word if one begins at its apostrophe.
    padded, stops = np.append(raw, [0, 0]), np.append(first, [True, True, True])
    marks = np.flatnonzero(begins & (raw == ord("'")))
    marks = marks[~stops[marks + 1]]
    one, two = padded[marks + 1], padded[marks + 2]
    short = np.isin(one, list(b"stmd"))
    long = ~stops[marks + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    begins[marks[short | long] + 1] = False
    after = np.concatenate([marks[short] + 2, marks[long] + 3])
    after = after[after < len(raw)]
    begins[after[kinds[after] == LETTER]] = True
    return begins


class BytePairCodec:
    """Ids of texts and texts of ids, from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, chars = spec["model"]["vocab"], byte_characters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(map(chars.__getitem__, t)) for t, i in vocab.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in chars.items():
            self.byte_ids[byte] = vocab[char]
        self.width = max(self.tokens) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.special_tokens = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        found = (self.keys[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at] * size + position, NO_PAIR)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """All merges of the words in the columns of ``symbols`` (-1 after a word's
        end; a power of two high). Merged-away symbols become -1."""
        size, n = symbols.shape
        short = size <= SHORT
        # All arrays are flat; what belongs to position p of word w is at p * n + w.
        words = np.arange(n)
        symbols = np.concatenate([symbols.ravel(), np.full(n, -1)])
        following = np.repeat(np.minimum(np.arange(1, size + 2), size), n)
        previous = np.repeat(np.arange(-1, size), n)
        leaves = self._leaves(symbols[:-n], symbols[n:], np.repeat(np.arange(size), n), size)
        tree = np.concatenate([np.full(0 if short else size * n, NO_PAIR), leaves])
        first = len(tree) - size * n
        level = 0 if short else size
        while level > 1:
            below = tree[level * n : 2 * level * n].reshape(level // 2, 2, n)
            tree[level // 2 * n : level * n] = below.min(1).ravel()
            level //= 2
        while True:
            root = (tree.reshape(size, n).min(0) if short else tree[n : 2 * n])[words]
            words, root = words[root != NO_PAIR], root[root != NO_PAIR]
            if not words.size:
                return symbols[:-n].reshape(size, n)
            rank, position = np.divmod(root, size)
            here = position * n + words
            gone = following[here] * n + words
            after, before = following[gone], previous[here]
            symbols[here], symbols[gone] = merged, _ = self.merged[rank], -1
            following[here], previous[after * n + words] = after, position
            # The leaf of the removed symbol, that of the merged one and that of its left neighbour.
            has = before >= 0
            left = (before * n + words)[has]
            tree[first + gone] = NO_PAIR
            tree[first + here] = self._leaves(merged, symbols[after * n + words], position, size)
            tree[first + left] = self._leaves(symbols[left], merged[has], before[has], size)
            if not short:
                of = np.concatenate([words, words, words[has]])
                node = size + np.concatenate([gone, here, left]) // n
                for _ in range(size.bit_length() - 1):
                    node >>= 1
                    tree[node * n + of] = np.minimum(tree[2 * node * n + of], tree[(2 * node + 1) * n + of])

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids as little-endian 32-bit integers."""
        raw = [word.encode("utf-8", "replace") for word in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(lengths) - lengths
        sizes = 2 << np.arange(40)
        kinds = np.searchsorted(sizes, lengths)
        for kind in np.unique(kinds).tolist():
            size, group = int(sizes[kind]), np.flatnonzero(kinds == kind)
            step = max(1, TREE_SYMBOLS // size)
            for i in range(0, len(group), step):
                part, place = group[i : i + step], np.arange(size)[:, None]
                own = symbols[np.minimum(starts[part] + place, len(symbols) - 1)]
                merged = self.merge(np.where(place < lengths[part], own, -1)).T
                kept = merged >= 0
                ids, ends = merged[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
                self.known.update(zip(map(words.__getitem__, part.tolist()), map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, in order, and how many there are up to each text's end."""
        encoded = [text.encode("utf-8", "replace") for text in texts]
        raw = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        first = np.zeros(len(raw) + 1, bool)
        first[[0, *ends]] = True
        begins = np.append(plain_words(raw, first[:-1]), True)
        for text, own, end in zip(texts, encoded, ends.tolist()):
            special = self.special_tokens and self.special_tokens.search(text)
            if special or not PLAIN.fullmatch(text):
                parts = self.special_tokens.split(text) if special else [text]
                words = [w for part in parts for w in ([part] if part in self.special else WORDS.findall(part))]
                begins[end - len(own) : end] = False
                begins[end - len(own) + np.cumsum([0, *(len(w.encode("utf-8", "replace")) for w in words[:-1])])] = True
        starts = np.flatnonzero(begins)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(raw))
        return words, np.searchsorted(starts, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known |= {t: int(i).to_bytes(4, "little") for t, i in self.special.items()}
        words, ends = self.cut(texts)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([word for word in distinct if word not in self.known])
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(found.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[[0, *ends]].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec for each worker process, so that its remembered words serve later tasks."""
    return BytePairCodec(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each row's id with ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (of the text decoded from those
    ids) and, if asked for, the ids as ``token_ids``.

    A null text counts as empty and has no tokens. Repeated rows and null ids are
    encoded like any other; other columns, whatever their names, are not read.
    ``tokenizer_json`` is the content of the tokenizer file, a few megabytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in chunks(batches, limit=2 << 20):
            ids = bpe.encode(filled(batch.column("text")).to_pylist())
            columns = {
                "id": batch.column("id"),
                "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            }
            if with_ids:
                columns["token_ids"] = pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    found = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).mapInArrow(run, schema)
    return found.withColumnRenamed("id", id_col)

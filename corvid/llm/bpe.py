"""BPE encoding and decoding by a tokenization automaton.

The automaton's states are the tokens just emitted, its arcs the tokens that may follow.
It starts with an arc between any two bytes.  Each merge (u, v) is compiled, in order, by
one gadget: the arc from u to v is cut, a new token uv can be reached wherever u could be
followed by v, and its state leads where v's state leads.  Every string then has exactly one
path whose labels spell it, which is its BPE encoding.  The finished arcs are stored as a
table of bits, and a word is encoded by looking up its transitions from left to right.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from corvid.session import ship_package
from corvid.tables import read_table

TOKENIZER = "word_bpe_49k.json"
WHITE_SPACE = regex.compile(r"\s+")
#: Distinct words whose path a task remembers, and the most characters of such a word.
KNOWN_WORDS = 150_000
KNOWN_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def _distinct_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table of bytes, and for each row the place of its like."""
    whole = np.ascontiguousarray(table).view(np.dtype((np.void, table.shape[1]))).ravel()
    _, first, place = np.unique(whole, return_index=True, return_inverse=True)
    return table[first], place


class Automaton:
    """Transitions and labels compiled from a vocabulary and its merges, in order.

    A transition is (token, length of its label, byte and bit in the row of the state that
    it leaves, first byte of the row of the state that it enters).
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.labels = {i: label for label, i in vocabulary.items()}
        ends = {label for label in vocabulary if label.endswith(word_end)}
        inner = [label for label in vocabulary if not word_end or label not in ends]
        table, places, states = self._compile(vocabulary, merges, inner)
        width = table.shape[1]
        #: For each state a row of bits, one per kind of token that may follow.
        self.table = table.tobytes()
        arcs = {label: (i, len(label.removesuffix(word_end)), places[label] // 8, 128 >> places[label] % 8,
                        states.get(label, 0) * width) for label, i in vocabulary.items()}
        #: Transitions by spelling: those that end a word, and those within one, where () marks the start of longer ones.
        self.last = {label.removesuffix(word_end): arcs[label] for label in ends}
        self.within = {label[:n]: () for label in inner for n in range(1, len(label))} | {label: arcs[label] for label in inner}

    @staticmethod
    def _compile(vocabulary: dict[str, int], merges: list[tuple[str, str]],
                 inner: list[str]) -> tuple[np.ndarray, dict[str, int], dict[str, int]]:
        """(table of bits, column of each token, row of each token's state), with one gadget per merge.

        While it grows, the table has a row per token and a bit per state that it may follow.
        A token that ends a word is never followed and needs no state.
        """
        made = {u + v for u, v in merges}
        rows = {label: row for row, label in enumerate([label for label in vocabulary if label not in made])}
        states = {label: i for i, label in enumerate(inner)}
        table = np.zeros((len(rows) + len(merges), len(states) // 8 + 1), np.uint8)
        for label in rows.keys() & states.keys():
            table[:len(rows), states[label] // 8] |= np.uint8(1 << states[label] % 8)
        for u, v in merges:
            new = len(rows)
            if u + v in rows:
                raise ValueError(f"two merges make the token {u + v!r}")
            if u + v in states:
                here, there = states[u + v], states[v]
                table[:new, here // 8] |= (table[:new, there // 8] >> there % 8 & 1) << here % 8
            table[rows[v], states[u] // 8] &= np.uint8(255 - (1 << states[u] % 8))
            table[new] = table[rows[u]]
            rows[u + v] = new
        # Tokens that may follow the same states become one column, states with the same followers one row.
        table, token_kind = _distinct_rows(table)
        by_state = np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1)
        table, state_kind = _distinct_rows(by_state)
        return table, {label: int(token_kind[row]) for label, row in rows.items()}, \
            {label: int(state_kind[i]) for label, i in states.items()}

    def encode(self, symbols: str) -> tuple[int, ...]:
        """The token ids along the path that spells one word.

        From left to right, the only transition with which a path can reach each position
        is looked up.  A word with signs that the vocabulary lacks has no path and no ids.
        """
        table, within, last = self.table, self.within, self.last
        # A token's own spelling leads to that token.
        if arc := last.get(symbols):
            return (arc[0],)
        end = len(symbols)
        reached: list[tuple] = [()] * end
        # Before the first token there is no state, and any token may come.
        for stop in range(1, end):
            if (arc := within.get(symbols[:stop])) is None:
                break
            reached[stop] = arc
        for at in range(1, end):
            if not reached[at]:
                continue
            row = reached[at][4]
            if (arc := last.get(symbols[at:])) and table[row + arc[2]] & arc[3]:
                path = [arc[0]]
                while at:
                    token, length, _, _, _ = reached[at]
                    path.append(token)
                    at -= length
                return tuple(reversed(path))
            for stop in range(at + 1, end):
                if (arc := within.get(symbols[at:stop])) is None:
                    break
                if arc and not reached[stop] and table[row + arc[2]] & arc[3]:
                    reached[stop] = arc
        return ()

    def decode(self, path: tuple[int, ...]) -> str:
        """The labels of the arcs along a path, parted by spaces."""
        return " ".join([self.labels[i] for i in path])


class Tokenizer:
    """Splits lower-cased texts into words as the vocabulary expects, and encodes these."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.automaton.labels.update({i: label for label, i in self.special.items()})
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        #: Word: its ids.  Run without white space: its ids, the ids as text, and the decoded ids.
        #: Tuples of plain values, unlike lists, are not visited by every garbage collection.
        self.paths: dict[str, tuple[int, ...]] = {}
        self.known: dict[str, tuple[tuple[int, ...], str, str]] = {}

    def _add(self, run: str) -> tuple[tuple[int, ...], str, str]:
        """Encode the words of a run without white space, and remember the result."""
        path = []
        # Letters alone are one word.
        for word in [run] if run.isalpha() else self.words(run):
            if (ids := self.paths.get(word)) is None:
                symbols = word if word.isascii() and word.isalpha() else "".join([self.symbols[b] for b in word.encode()])
                ids = self.automaton.encode(symbols)
                if len(word) <= KNOWN_LENGTH:
                    self.paths[word] = ids
            path += ids
        path = tuple(path)
        if max(len(self.known), len(self.paths)) >= KNOWN_WORDS:
            self.known.clear()
            self.paths.clear()
        found = path, " ".join(map(str, path)), self.automaton.decode(path)
        if len(run) <= KNOWN_LENGTH:
            self.known[run] = found
        return found

    def encode(self, text: str) -> list[tuple[tuple[int, ...], str, str]]:
        """For each run without white space: its ids, the ids as text, and the decoded ids."""
        known, found = self.known, []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                found.append(((self.special[part],), str(self.special[part]), part))
                continue
            if not part.isascii():
                # Capital sigma is lower-cased alike at the end of a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # Python takes four control characters for white space that Unicode does not.
            runs = WHITE_SPACE.split(part) if any(c in part for c in "\x1c\x1d\x1e\x1f") else part.split()
            found += [known.get(r) or self._add(r) for r in runs]
        return found


@lru_cache(maxsize=1)
def read_tokenizer(folder: str, name: str = TOKENIZER) -> Tokenizer:
    """The compiled tokenizer of a vocabulary file."""
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return Tokenizer(json.load(file))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, digests: bool = False) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) for every row of ``docs``.

    With ``digests``: (doc_id, n_tokens, ids_sha256, decoded_sha256) instead, which spares
    writing what is only compared.  Null and empty texts have no tokens.  Rows that repeat
    are each encoded; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    sha = lambda parts: hashlib.sha256(" ".join(parts).encode()).hexdigest()

    def digest_columns(found: list) -> tuple:
        # A run of signs that the vocabulary lacks has no ids and adds no text.
        found = [f for f in found if f[0]]
        return sum([len(f[0]) for f in found]), sha([f[1] for f in found]), sha([f[2] for f in found])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in rows:
            # A few texts at a time, as ids take several times the memory of the text.
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                encoded = (words.encode(t or "") for t in part.column(1).to_pylist())
                if digests:
                    n, ids, decoded = zip(*map(digest_columns, encoded))
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(ids), pa.array(decoded)],
                                                     ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    pairs = [(np.array([i for f in found for i in f[0]], np.int32), " ".join([f[2] for f in found if f[0]]))
                             for found in encoded]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array([p[0] for p in pairs], pa.list_(pa.int32())),
                                                      pa.array([p[1] for p in pairs], pa.string())], ["doc_id", "ids", "decoded"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests \
        else "doc_id long, ids array<int>, decoded string"
    return docs.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(batches, schema)


def token_report(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Token counts and checksums of every document, its ids and the text decoded from them."""
    tokenizer = read_tokenizer(folder or os.environ["TOKENIZER_DIR"])
    return encode_texts(read_table(spark, tables, "documents"), tokenizer, digests=True)

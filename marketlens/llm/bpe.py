"""Byte-pair encoding by a deterministic automaton over tokens."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# Code points assigned after Unicode 16. Tokenizers that know only that version
# take them for signs, while the ``regex`` package takes many for letters or digits.
UNKNOWN = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
LETTER, DIGIT = (rf"[\p{{{kind}}}--[{UNKNOWN}]]" for kind in "LN")
# The split of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{DIGIT}+| ?[^\p{{White_Space}}{LETTER}{DIGIT}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same split for code points below U+0250, with the faster standard package.
_LATIN = r"A-Za-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u024F"
_NUMBER = r"0-9\xB2\xB3\xB9\xBC-\xBE"
_BLANK = r"\t-\r \x85\xA0"
LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LATIN}{_NUMBER}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)
# A blank before a sign that is not white space always starts a new word.
_UNITS = re.compile(r" (?=\S)")
_CACHED = 400_000
_STATES = 1_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """Accepts exactly the token sequences that the merge rules produce.

    It starts as one state with a loop for every byte. Each merge ``u v -> uv``
    then adds a gadget: a copy of the state that ``u`` leads to, without the
    arc ``v``, becomes the new target of ``u``; and wherever ``u`` could be
    read, ``uv`` can be read too, leading where ``v`` led. So every token has
    one target state, and a state is its parent's arcs at the time of the copy
    less one. Storing just that keeps the automaton linear in the merges.

    Texts are read byte by byte. A reading state holds the tokens that are
    under way, each with the token state before it, and the last token so far.
    Its transitions are worked out from the automaton when they are first
    needed and kept in a table, so a known stretch costs one look-up a byte.
    """

    def __init__(self, spec: str):
        """Compile a tokenizer description (the JSON text of a byte-level BPE model)."""
        described = json.loads(spec)
        model, symbols = described["model"], byte_symbols()
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.labels = [b""] * size
        for token, i in vocabulary.items():
            self.labels[i] = bytes(symbols[c] for c in token)
        self.target = [-1] * size
        self.left = [-1] * size
        self.born = [0] * size
        for symbol in symbols:
            self.target[vocabulary[symbol]] = 0
        self.parent, self.removed, self.copied = [-1], [-1], [0]
        for time, merge in enumerate(model["merges"], start=1):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            joined, u, v = vocabulary[u + v], vocabulary[u], vocabulary[v]
            if self.target[u] < 0 or self.target[v] < 0 or not self.has_arc(self.target[u], v):
                continue  # no text reaches this merge
            self.left[joined], self.born[joined] = u, time
            self.target[joined] = self.target[v]
            self.parent.append(self.target[u])
            self.removed.append(v)
            self.copied.append(time)
            self.target[u] = len(self.parent) - 1
        accepted = [t for t in range(size) if self.target[t] >= 0]
        for content, i in self.special.items():
            self.labels[i] = content.encode()
        self.sizes = [len(label) for label in self.labels]
        # A tree of the labels' bytes: (node, next byte) leads to a node, which may end a token.
        self._child: dict[int, int] = {}
        self._ends = [-1]
        for token in accepted:
            node = 0
            for byte in self.labels[token]:
                node = self._child.setdefault(node << 8 | byte, len(self._ends))
                if node == len(self._ends):
                    self._ends.append(-1)
            self._ends[node] = token
        self._arcs: dict[tuple[int, int], bool] = {}
        self._forget()

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow in ``state``."""
        while state > 0:
            if self.born[token] >= self.copied[state]:
                token = self.left[token]  # added after the copy, wherever its left part had an arc
            elif token == self.removed[state]:
                return False
            else:
                state = self.parent[state]
        return True

    def _forget(self) -> None:
        """Start an empty table of transitions: one reading state, with nothing read."""
        self._next: dict[int, int] = {}
        self._states: dict[tuple, int] = {}
        self._reading: list[tuple] = [((0, 0),)]
        self._last = [-1]

    def _step(self, reading: int, byte: int) -> int:
        """Work out where ``byte`` leads, and enter it into the table."""
        arcs, last, open_tokens = self._arcs, -1, []
        for state, node in self._reading[reading]:
            node = self._child.get(node << 8 | byte)
            if node is None:
                continue
            open_tokens.append((state, node))
            token = self._ends[node]
            if token >= 0 and last < 0:
                arc = arcs.get((state, token))
                if arc is None:
                    arc = arcs[state, token] = self.has_arc(state, token)
                if arc:
                    last = token
        # Exactly one accepted sequence spells any bytes, so one token has ended here.
        open_tokens.append((self.target[last], 0))
        key = (last, *open_tokens)
        to = self._states.get(key)
        if to is None:
            to = self._states[key] = len(self._reading)
            self._reading.append(key[1:])
            self._last.append(last)
        self._next[reading << 8 | byte] = to
        return to

    def encode_word(self, word: bytes) -> list[int]:
        """The one accepted token sequence that spells ``word``."""
        if len(self._reading) > _STATES:
            self._forget()
            self._arcs.clear()
        table, last, reading, path = self._next, self._last, 0, []
        for byte in word:
            to = table.get(reading << 8 | byte)
            reading = self._step(reading, byte) if to is None else to
            path.append(last[reading])
        tokens, at = [], len(word)
        while at:
            tokens.append(path[at - 1])
            at -= self.sizes[tokens[-1]]
        tokens.reverse()
        return tokens


class Encoder:
    """Encodes and decodes whole Arrow batches, remembering the words it has seen."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.labels = pa.array(automaton.labels, type=pa.large_binary())
        self.units: dict[str, bytes] = {}
        names = sorted(automaton.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _unit(self, unit: str) -> bytes:
        words = (LATIN_WORDS if unit.isascii() or max(unit) < "\u0250" else WORDS).findall(unit)
        packed = b"".join([self.units.get(w) or self._word(w) for w in words])
        if len(words) > 1:
            self._keep(unit, packed)
        return packed

    def _word(self, word: str) -> bytes:
        packed = array("i", self.automaton.encode_word(word.encode())).tobytes()
        self._keep(word, packed)
        return packed

    def _keep(self, text: str, packed: bytes) -> None:
        if len(self.units) >= _CACHED:
            self.units.clear()
        if len(text) < 64:
            self.units[text] = packed

    def _plain(self, text: str) -> bytes:
        first, *rest = _UNITS.split(text)
        cache, unit = self.units, self._unit
        packed = [unit(first)] if first else []
        for word in rest:
            word = " " + word
            ids = cache.get(word)
            packed.append(unit(word) if ids is None else ids)
        return b"".join(packed)

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = []
        for text in texts:
            text = text.as_py() or ""
            if self.special and self.special.search(text):
                packed.append(
                    b"".join(
                        np.int32(self.automaton.special[p]).tobytes() if k % 2 else self._plain(p)
                        for k, p in enumerate(self.special.split(text))
                    )
                )
            else:
                packed.append(self._plain(text))
        offsets = np.zeros(len(packed) + 1, dtype=np.int64)
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        ids = np.frombuffer(b"".join(packed), dtype=np.int32)
        return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        labels = pc.take(self.labels, ids.values)
        ends = np.frombuffer(labels.buffers()[1], dtype=np.int64)[labels.offset :]
        data = memoryview(labels.buffers()[2] or b"")
        cuts = ends[ids.offsets.to_numpy()].tolist()
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])], type=pa.large_string()
        )


def tokenize(docs: DataFrame, key: str, text: str, spec: str) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary and decode it again.

    ``spec`` is the JSON text of the tokenizer; it is compiled once and sent to
    every task. Returns ``key``, ``ids`` (token ids) and ``decoded`` (the ids'
    labels joined). Null and empty texts have no tokens. Names of special
    tokens inside a text become those tokens, and no others are added. One row
    comes back per input row; other columns are ignored.
    """
    # A Python worker keeps the encoder, and the words it remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(TokenAutomaton(spec)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids.cast(pa.list_(pa.int32())), encoder.decode(ids).cast(pa.string())],
                    ["k", "ids", "decoded"],
                )

    rows = docs.select(docs[key].alias("k"), docs[text].cast("string").alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    return rows.mapInArrow(run, f"k {kind}, ids array<int>, decoded string").withColumnRenamed("k", key)

"""Byte-level BPE encoding and decoding with a compiled token automaton.

A merge list is compiled into a deterministic automaton over tokens. It starts
as one state that loops on every byte. Each merge ``(a, b)`` then adds one
gadget: the state behind ``a`` loses its arc ``b``, and wherever ``a b`` led,
the new token ``ab`` leads too. The paths left at the end are exactly the token
sequences that merging would produce, so every byte string has one path.

Since every arc with the same token leads to the same state, a state is named
by the token that enters it. An arc is missing when one of the gadgets removed
it, which is looked up in the table of merges along the two tokens' outer
edges; looked-up arcs are kept in a transition table.
"""

from __future__ import annotations

import json
from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The published split of byte-level BPE: contractions, words, numbers, marks
# and white space, each with at most one leading space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALWAYS = 1 << 40
_WORDS_KEPT = 150_000
_ARCS_KEPT = 300_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of one tokenizer, with its special tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list, special: dict[str, int]):
        of = byte_characters()
        self.labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            self.labels[i] = bytes(of[c] for c in token)
        for token, i in special.items():
            self.labels[i] = token.encode()
        self.arcs = {self.labels[i]: i for i in vocabulary.values()}
        self.longest = max(map(len, self.arcs))
        self.special = special
        # For each token: the tokens on its left and right edge, each with the
        # time of the merge that took it up into a longer token.
        self.left = {i: ((i, _ALWAYS),) for i in vocabulary.values()}
        self.right = dict(self.left)
        self.removed: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(merges):
            self._add_gadget(time, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self._start()

    def _add_gadget(self, time: int, a: int, b: int, ab: int) -> None:
        self.removed[a, b] = time
        self.left[ab] = ((ab, _ALWAYS), (a, time), *self.left[a][1:])
        self.right[ab] = ((ab, _ALWAYS), (b, time), *self.right[b][1:])

    def _start(self) -> None:
        # Words met lately, and those met before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.table: dict[tuple[int, int], bool] = {}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({names})").split if names else None
        self.split_words = regex.compile(WORDS).findall

    def __getstate__(self) -> dict:
        kept = ("labels", "arcs", "longest", "special", "left", "right", "removed")
        return {k: self.__dict__[k] for k in kept}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that entered ``state``."""
        for a, until in self.right[state]:
            for b, taken_up in self.left[token]:
                time = self.removed.get((a, b))
                if time is not None and time < until and time <= taken_up:
                    return False
        return True

    def path(self, word: bytes) -> list[int]:
        """The token ids of the only path that spells ``word``.

        Longer arcs are tried first. There is one path to each position, so a
        position from which no arc leads on is never entered again.
        """
        arcs, table, longest, size = self.arcs, self.table, self.longest, len(word)
        path, ends, closed, end = [-1], [0], set(), min(longest, size)
        while ends[-1] < size:
            start, state = ends[-1], path[-1]
            while end > start:
                token = arcs.get(word[start:end])
                if token is not None and end not in closed:
                    if not start:
                        break
                    arc = state << 20 | token
                    known = table.get(arc)
                    if known is None:
                        if len(table) >= _ARCS_KEPT:
                            table.clear()
                        known = table[arc] = self.has_arc(state, token)
                    if known:
                        break
                end -= 1
            if end > start:
                path.append(token)
                ends.append(end)
                end = min(end + longest, size)
            else:
                closed.add(start)
                path.pop()
                end = ends.pop() - 1
        return path[1:]

    def _word(self, word: str) -> bytes:
        ids = self.older.get(word) or array("i", self.path(word.encode())).tobytes()
        if len(self.words) >= _WORDS_KEPT:
            self.words, self.older = {}, self.words
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids as packed 32-bit integers."""
        new, out = self._word, []
        for k, part in enumerate(self.split_special(text) if self.split_special else [text]):
            if k % 2:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out += [self.words.get(w) or new(w) for w in self.split_words(part)]
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids' labels spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


def read_automaton(path: str) -> TokenAutomaton:
    """Compile the automaton of a ``tokenizers`` JSON file (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    vocabulary = {t: i for t, i in stored["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return TokenAutomaton(vocabulary, merges, special)


def _packed(texts: pa.Array, automaton: TokenAutomaton) -> tuple[pa.Array, list[bytes]]:
    """Token ids of all texts as a list array, and of each text as packed integers."""
    packed = [automaton.encode(t.as_py() or "") for t in texts]
    ends = array("i", [0])
    for ids in packed:
        ends.append(ends[-1] + len(ids) // 4)
    offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
    return pa.ListArray.from_arrays(offsets, values), packed


def encode(text: Column, automaton: TokenAutomaton) -> Column:
    """Token ids of each whole text, as ``array<int>``. A null text has none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _packed(texts, automaton)[0]

    return token_ids(text)


def decode(ids: Column, automaton: TokenAutomaton) -> Column:
    """The text of each list of token ids. A null list gives an empty text."""

    @F.arrow_udf("string")
    def spelled(lists: pa.Array) -> pa.Array:
        return pa.array([automaton.decode(x.as_py() or []) for x in lists], pa.string())

    return spelled(ids)


def encode_and_decode(
    docs: DataFrame, automaton: TokenAutomaton, text: str = "text", ids: str = "token_ids", decoded: str = "decoded"
) -> DataFrame:
    """Add each text's token ids and what they decode to, in one pass.

    Null and empty texts get no ids and an empty decoded text. Columns of
    ``docs`` that are named like the new ones are replaced; repeated rows stay.
    """

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def coded(texts: pa.Array) -> pa.Array:
        lists, packed = _packed(texts, automaton)
        spelled = [automaton.decode(memoryview(p).cast("i").tolist()) for p in packed]
        return pa.StructArray.from_arrays([lists, pa.array(spelled, pa.string())], ["ids", "decoded"])

    found = docs.withColumn("__coded", coded(F.col(text)))
    return found.withColumns({ids: F.col("__coded.ids"), decoded: F.col("__coded.decoded")}).drop("__coded")

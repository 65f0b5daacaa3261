"""Token counts of texts, by a tokenizer compiled into finite-state transducers.

The tokenizer lower-cases a text, cuts it into words and merges the bytes of
each word by priority.  Two transducers read the text instead, one byte at a
time, and their transitions say how the number of tokens changes:

* The *word* transducer finds where words begin.  It has five states, so the
  effect of a chunk of text is a small map from the state before it to the
  state after it.  The maps of all chunks are worked out side by side and
  composed by a parallel prefix scan, which gives the state before each chunk.
* The *token* transducer starts afresh at each word.  Merging by priority gives
  every prefix of a word one encoding, whose last token is the one that is
  compatible with the encoding before it.  A state holds what later bytes need:
  the vocabulary prefixes that end here, with the token before each and how
  many tokens lie in between.  States are made when a text first reaches them
  and forgotten when there are too many.

All words of a slice of rows take their steps together, as numpy arrays.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.llm.frames import utf8, with_arrow_columns

WORD_END = "</w>"
SPECIAL = ("<|startoftext|>", "<|endoftext|>")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SLOT_BITS = 21           # of the table of transitions, which is at most half full
MOST_PAIRS = 400_000
TOGETHER_BYTES = 1 << 20
CHUNK = 64
FEW_WORDS = 8            # so few are followed one by one, this many bytes at a time
STRETCH = 4096

# classes of bytes, and the states of the word transducer
SPACE, LETTER, DIGIT, OTHER, SHORT, LONG, INSIDE = range(7)  # SHORT, LONG: apostrophes of 's and of 're
FRESH, IN_LETTERS, IN_OTHERS, ONE_LEFT, TWO_LEFT = range(5)
NEXT_STATE = np.array([
    # FRESH     IN_LETTERS  IN_OTHERS   ONE_LEFT  TWO_LEFT
    [FRESH, FRESH, FRESH, FRESH, FRESH],                      # SPACE
    [IN_LETTERS, IN_LETTERS, IN_LETTERS, FRESH, ONE_LEFT],    # LETTER
    [FRESH, FRESH, FRESH, FRESH, ONE_LEFT],                   # DIGIT
    [IN_OTHERS, IN_OTHERS, IN_OTHERS, FRESH, ONE_LEFT],       # OTHER
    [ONE_LEFT, ONE_LEFT, IN_OTHERS, FRESH, ONE_LEFT],         # SHORT
    [TWO_LEFT, TWO_LEFT, IN_OTHERS, FRESH, ONE_LEFT],         # LONG
    [FRESH, IN_LETTERS, IN_OTHERS, ONE_LEFT, TWO_LEFT],       # INSIDE a character
], dtype=np.uint8)
BEGINS_WORD = np.array([
    [0, 0, 0, 0, 0],
    [1, 0, 1, 0, 0],
    [1, 1, 1, 0, 0],
    [1, 1, 0, 0, 0],
    [1, 1, 0, 0, 0],
    [1, 1, 0, 0, 0],
    [0, 0, 0, 0, 0],
], dtype=bool)


@dataclass(frozen=True)
class Merges:
    """A tokenizer's vocabulary and merges, best first, as its file lists them."""

    tokens: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]


def load_merges(tokenizer_file: str) -> Merges:
    """Read a byte-level BPE tokenizer with word ends, lower case and this module's word pattern."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    model, text = spec["model"], json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
    if (model["end_of_word_suffix"] != WORD_END or json.dumps(PATTERN) not in text or "Lowercase" not in text
            or {t["content"] for t in spec["added_tokens"]} != set(SPECIAL)):
        raise ValueError(f"{tokenizer_file} is not a lower-case BPE tokenizer with word ends")
    return Merges(tuple(model["vocab"]), tuple(map(tuple, model["merges"])))


def byte_names() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Transitions:
    """A hash table from (state, symbol) to (next state, change), packed; 0 is unknown.

    Many keys are looked up at once; a taken slot sends a key on to the next.
    """

    def __init__(self):
        self.keys = np.full(1 << SLOT_BITS, -1, dtype=np.int64)
        self.values = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        self.used = 0

    @staticmethod
    def first_slot(keys):
        return (keys * 0x9E3779B1 >> 11) & ((1 << SLOT_BITS) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self.first_slot(keys)
        there = self.keys[slots]
        others = np.flatnonzero((there != keys) & (there >= 0))
        while len(others):
            slots[others] = (slots[others] + 1) & ((1 << SLOT_BITS) - 1)
            there = self.keys[slots[others]]
            others = others[(there != keys[others]) & (there >= 0)]
        return self.values[slots]

    def put(self, key: int, value: int) -> None:
        slot = self.first_slot(key)
        while self.keys[slot] >= 0:
            slot = (slot + 1) & ((1 << SLOT_BITS) - 1)
        self.keys[slot], self.values[slot] = key, value
        self.used += 1


class TokenTransducer:
    """Steps through words and tells how each byte changes the number of tokens.

    Symbols are bytes, plus 256 for the last one of a word.
    """

    def __init__(self, merges: Merges):
        self.ranks = {pair: rank for rank, pair in enumerate(merges.pairs)}
        names = {name: b for b, name in enumerate(byte_names())}
        self.parts: list[list[str]] = []          # of each token, its single symbols
        self.children: list[dict[int, int]] = [{}]  # of each vocabulary prefix
        self.token_at: list[int | None] = [None]
        for number, token in enumerate(merges.tokens):
            ends = token.endswith(WORD_END)
            body = list(token.removesuffix(WORD_END) if ends else token)
            node = 0
            for i, name in enumerate(body):
                symbol = names[name] + 256 * (ends and i == len(body) - 1)
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][symbol]
            self.token_at[node] = number
            self.parts.append(body[:-1] + [body[-1] + WORD_END * ends])
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.transitions = Transitions()
        self.number(((0, None, 0),))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def make_room(self, active: np.ndarray) -> None:
        """Forget all transitions if there are many, and all but the active states, which get new numbers."""
        if 2 * self.transitions.used > 1 << SLOT_BITS:
            used, places = np.unique(active, return_inverse=True)
            kept = [self.states[i] for i in used]
            self.clear()
            active[:] = np.array([self.number(s) for s in kept])[places]

    def merged(self, parts: list[str]) -> list[str]:
        while len(parts) > 1:
            best, at = min((self.ranks.get((parts[i], parts[i + 1]), np.inf), i) for i in range(len(parts) - 1))
            if best == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, before: int | None, token: int) -> bool:
        """Whether merging the symbols of both tokens gives these two tokens."""
        answer = self.pairs.get((before, token))
        if answer is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            sides = [self.parts[t] for t in (before, token) if t is not None]
            answer = self.merged(sum(sides, [])) == ["".join(s) for s in sides]
            self.pairs[before, token] = answer
        return answer

    def learn(self, key: int) -> None:
        """Work out the transition of a state and a symbol."""
        state, symbol = key >> 9, key & 511
        grown = [(self.children[node][symbol], before, back) for node, before, back in self.states[state]
                 if symbol in self.children[node]]
        last, change = next((self.token_at[node], back + 1) for node, before, back in grown
                            if self.token_at[node] is not None and self.compatible(before, self.token_at[node]))
        after = 0
        if symbol < 256:
            after = self.number((*((node, before, back - change) for node, before, back in grown
                                   if self.children[node]), (0, last, 0)))
        self.transitions.put(key, after << 8 | change + 128)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one symbol each, and the changes in the number of tokens."""
        keys = states << 9 | symbols
        packed = self.transitions.get(keys)
        if not packed.all():
            for key in np.unique(keys[packed == 0]).tolist():
                self.learn(key)
            packed = self.transitions.get(keys)
        return packed >> 8, (packed & 255) - 128

    def count(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word, given where it starts in ``symbols`` and its length."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        longer = np.searchsorted(-lengths, -np.arange(lengths[0]))  # words with more than i symbols come first
        states, counts = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        for i, active in enumerate(longer.tolist()):
            if active <= FEW_WORDS:
                self.follow(symbols, starts[:active] + i, lengths[:active] - i, states[:active], counts[:active])
                break
            self.make_room(states[:active])
            states[:active], changes = self.step(states[:active], symbols[starts[:active] + i])
            counts[:active] += changes
        result = np.empty_like(counts)
        result[order] = counts
        return result

    def follow(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               states: np.ndarray, counts: np.ndarray) -> None:
        """Go on with a few long words one after the other, changing ``states`` and ``counts``."""
        known: dict[int, int] = {}
        for word, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            for at in range(start, start + length, STRETCH):
                state, total = int(states[word]), 0
                for symbol in symbols[at:min(at + STRETCH, start + length)].tolist():
                    key = state << 9 | symbol
                    if key not in known:
                        after, change = self.step(np.array([state]), np.array([symbol]))
                        known[key] = int(after[0]) << 8 | int(change[0]) + 128
                    state, total = known[key] >> 8, total + (known[key] & 255) - 128
                states[word] = state
                counts[word] += total
                before = self.transitions
                self.make_room(states)
                if self.transitions is not before:
                    known.clear()


def character_classes() -> np.ndarray:
    """SPACE, LETTER, DIGIT or OTHER for every code point."""
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else DIGIT
        elif chr(code).isspace() and not 0x1C <= code <= 0x1F:
            classes[code] = SPACE
    return classes


def normalized(text: str) -> str:
    """``text`` composed and lower-cased, each character by itself."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte, given the bytes' classes."""
    chunks = -(-len(classes) // CHUNK)
    padded = np.zeros(chunks * CHUNK, dtype=np.uint8)
    padded[:len(classes)] = classes
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(5, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = NEXT_STATE[column[:, None], maps]
    reach = 1
    while reach < chunks:  # afterwards, maps[i] is the effect of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    states = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    begins = np.empty((CHUNK, chunks), dtype=bool)
    for i, column in enumerate(columns):
        begins[i] = BEGINS_WORD[column, states]
        states = NEXT_STATE[column, states]
    return begins.T.reshape(-1)[:len(classes)]


class TokenCounter:
    """Counts the tokens of many texts at once."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.transducer = TokenTransducer(merges)
        self.classes = character_classes()

    def byte_classes(self, text: str, data: np.ndarray) -> np.ndarray:
        """The class of each byte of ``text``; what goes on with a character is INSIDE."""
        if text.isascii():
            classes = self.classes[data]
        else:
            first = (data & 0xC0) != 0x80
            classes = self.classes[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")][np.cumsum(first) - 1]
            classes[~first & (classes != SPACE)] = INSIDE
        for place in np.flatnonzero(data == ord("'")).tolist():
            follows = data[place + 1:place + 3].tobytes()
            if follows[:1] in (b"s", b"t", b"m", b"d"):
                classes[place] = SHORT
            elif follows in (b"re", b"ve", b"ll"):
                classes[place] = LONG
        return classes

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; special strings count as one token."""
        special = np.array([sum(t.count(s) for s in SPECIAL) if "<|" in t else 0 for t in texts], dtype=np.int64)
        plain = [re.sub("|".join(map(re.escape, SPECIAL)), " ", t) if n else t for t, n in zip(texts, special)]
        plain = [normalized(t) + " " for t in plain]  # a space ends every word, so texts can be joined
        whole = "".join(plain)
        data = np.frombuffer(whole.encode(), dtype=np.uint8)
        classes = self.byte_classes(whole, data)
        starts = np.flatnonzero(word_starts(classes))
        if not len(starts):
            return special
        lengths = np.add.reduceat(classes != SPACE, starts, dtype=np.int64)
        symbols = data.astype(np.int64)
        symbols[starts + lengths - 1] += 256
        counts = self.transducer.count(symbols, starts, lengths)
        ends = np.cumsum([len(t) if t.isascii() else len(t.encode()) for t in plain])
        return special + np.bincount(np.searchsorted(ends, starts, side="right"), weights=counts,
                                     minlength=len(texts)).astype(np.int64)


def gathered(texts: list[bytes]) -> Iterator[list[str]]:
    """``texts`` in groups of about a megabyte, so that the arrays of a group stay small."""
    group, size = [], 0
    for text in texts:
        group.append(text.decode("utf-8", "replace"))
        size += len(text)
        if size >= TOGETHER_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


_counter: list[TokenCounter] = []


def _counter_for(merges: Merges) -> TokenCounter:
    """The worker's counter, built once for as long as the tokenizer stays the same."""
    if not _counter or _counter[0].merges != merges:
        _counter[:] = [TokenCounter(merges)]
    return _counter[0]


def with_token_counts(docs: DataFrame, merges: Merges, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_bytes`` (of UTF-8) and ``n_tokens`` to every document.

    A null text counts as empty and has no tokens.  Repeated rows stay.
    Columns with one of the new names are replaced, those in ``drop`` left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def make(texts: pa.Array) -> list:
        whole = [t or b"" for t in utf8(texts)]
        counter = _counter_for(shared.value)
        counts = [counter.count(group) for group in gathered(whole)]
        return [[len(t) for t in whole], np.concatenate([np.zeros(0, dtype=np.int64), *counts])]

    return with_arrow_columns(docs, {text: "string"}, "n_bytes bigint, n_tokens bigint", make, drop)

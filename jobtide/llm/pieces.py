"""SentencePiece BPE encoding and decoding with a table of last tokens per prefix.

Merging pairs by priority gives every prefix of a text one encoding, and the
last token of each prefix's encoding determines all of it: drop that token and
the rest is the encoding of a shorter prefix.  So encoding is one pass: an
Aho-Corasick automaton names the tokens that end at each position, and the one
that is compatible with the last token before it is stored.  Reading the table
backwards gives the ids.  The time is linear in the text, also without spaces.

Two tokens are compatible if merging the characters of both gives just these
two.  No piece of the vocabulary joins a word to a following space or line
break, so a text is cut there, and each distinct piece of text is encoded once
per worker while it is remembered.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.llm.frames import utf8, with_arrow_columns

SPACE = "▁"
REMEMBERED = 150_000
LONGEST_REMEMBERED = 48

codecs.register_error("byte_by_byte", lambda e: ("�", e.start + 1))


@dataclass(frozen=True)
class Vocabulary:
    """What encoding needs of a model: pieces with merge ranks, and the ids of bytes."""

    ranks: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin: int
    end: int


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a BPE model with byte fallback whose normaliser leaves text as it is."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize("A  ﬁ\n") != f"{SPACE}A{SPACE}{SPACE}ﬁ\n":
        raise ValueError(f"{model_file} normalises text; only identity models are supported")
    ranks, ids, byte_ids, surfaces = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surfaces.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i):
            surfaces.append(b"")
        elif model.is_unknown(i):
            surfaces.append(" ⁇ ".encode())
        else:
            ids[piece], ranks[piece] = i, -model.get_score(i)
            surfaces.append(piece.replace(SPACE, " ").encode())
    if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in ids):
        raise ValueError(f"{model_file} has pieces that go on after a word's end")
    return Vocabulary(ranks, ids, byte_ids, surfaces, model.bos_id(), model.eos_id())


def merged(parts: list[str], ranks: dict[str, float]) -> list[str]:
    """Merge neighbours, the best-ranked pair first and of equals the leftmost."""
    while len(parts) > 1:
        best, at = min((ranks.get(parts[i] + parts[i + 1], np.inf), i) for i in range(len(parts) - 1))
        if best == np.inf:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Encoder:
    """Encodes and decodes whole texts; remembers a bounded number of words and pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.names = {i: piece for piece, i in vocabulary.ids.items()}
        self.edges = [np.array([i], dtype="<u4").tobytes() for i in (vocabulary.begin, vocabulary.end)]
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            if merged(list(piece), vocabulary.ranks) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces gives these two pieces."""
        key = left << 32 | right
        answer = self.pairs.get(key)
        if answer is None:
            if len(self.pairs) >= 2 * REMEMBERED:
                self.pairs.clear()
            a, b = self.names[left], self.names[right]
            answer = self.pairs[key] = merged(list(a + b), self.vocabulary.ranks) == [a, b]
        return answer

    def encode_piece(self, text: str) -> bytes:
        """Ids of text that holds no end of a word inside, as packed 32-bit integers."""
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs, compatible = self.pairs, self.compatible
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                start = end - token[1]
                before = last[start]  # none: a start, or a character without a piece, which stands alone
                if before is None or pairs.get(before[0] << 32 | token[0]) or compatible(before[0], token[0]):
                    last[end] = token
        ids: list[int] = []
        at = len(text)
        while at:
            token = last[at]
            if token is None:
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                ids.append(token[0])
                at -= token[1]
        return np.array(ids[::-1], dtype="<u4").tobytes()

    def lookup(self, part: str) -> bytes:
        """Ids of one piece of text, remembered unless it is very long."""
        ids = self.older.get(part) or self.encode_piece(part.replace(" ", SPACE))
        if len(part) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` between the begin and end ids, packed little-endian."""
        if not text:
            return b"".join(self.edges)
        parts = re.findall(r"\n| *[^ \n]+| +", " " + text.replace(SPACE, " "))
        lookup = self.lookup
        return b"".join([self.edges[0], *[self.known.get(p) or lookup(p) for p in parts], self.edges[1]])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; the space that encoding put in front goes again."""
        surfaces = self.vocabulary.surfaces
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        text = b"".join([surfaces[i] for i in ids]).decode("utf-8", errors="byte_by_byte")
        first = next((i for i in ids if surfaces[i]), None)
        return text[1:] if first in self.names and text.startswith(" ") else text


_encoder: list[Encoder] = []


def _encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder, built once for as long as the vocabulary stays the same."""
    if not _encoder or _encoder[0].vocabulary != vocabulary:
        _encoder[:] = [Encoder(vocabulary)]
    return _encoder[0]


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text",
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ids`` (packed little-endian 32-bit ids), ``n_tokens`` and ``decoded``.

    A null or empty text has the begin and end ids only and decodes to an
    empty text.  Repeated rows stay.  Columns with one of the new names are
    replaced, those in ``drop`` left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make(texts: pa.Array) -> list:
        encoder = _encoder_for(shared.value)
        ids = [encoder.encode((t or b"").decode("utf-8", "replace")) for t in utf8(texts)]
        return [ids, [len(i) // 4 for i in ids], [encoder.decode(i) for i in ids]]

    return with_arrow_columns(docs, {text: "string"}, "ids binary, n_tokens bigint, decoded string", make, drop)

"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find what is written in the usual way.  A character tagger, trained on
those finds and on variants of them, adds spans that the patterns miss, such as
phone numbers without a country code.  It reads overlapping windows around
characters that such data can't do without; each character takes its tag from
the window in which it lies furthest from an edge, so that spans run on over
window borders.  Places count characters and ends are exclusive.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.frames import utf8, with_arrow_columns, written
from jobtide.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
SPAN = "struct<kind: int, first: int, last: int>"
PIECE = "struct<at: int, text: string>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"@|[0-9](?:[ ().-]*[0-9]){3}")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit fits the others, by the rule that card numbers follow."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ on, which keeps the time linear in long words."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def usual_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find: kind, first character and end, by kind and place."""
    found = [(0, *span) for span in emails(text)]
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text)
                  if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def windows(text: str) -> list[tuple[int, str]]:
    """Windows with an @ or several digits close together, and where they start."""
    starts = {k * STEP for m in HINT.finditer(text)
              for k in range(max(0, m.start() // STEP - 1), (m.end() - 1) // STEP + 1)}
    return [(s, text[s:s + WINDOW]) for s in sorted(starts)]


def plausible(kind: int, text: str) -> bool:
    """Whether a span that only the tagger found can be what it is taken for."""
    number = digits_of(text)
    return (DOMAIN.search(text) is not None if kind == 0 else IP.fullmatch(text) is not None if kind == 1
            else 13 <= len(number) <= 19 and luhn(number) if kind == 2
            else 10 <= len(number) <= 15 and re.fullmatch(r"[(]?[0-9]+([ ().-]{1,2}[0-9]+){2,}", text) is not None)


def reconciled(pieces: list[tuple[int, str]], tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans over all windows of a text, each character tagged by the window it is deepest in."""
    best: dict[int, tuple[int, int, str]] = {}
    for (start, text), row in zip(pieces, tags, strict=True):
        for i, character in enumerate(text):
            depth = min(i, WINDOW - 1 - i)
            if start + i not in best or depth > best[start + i][0]:
                best[start + i] = depth, int(row[i]), character
    found, open_at = [], None
    for place in sorted(best) + [-1]:
        tag = best[place][1] if place >= 0 else 0
        if open_at and (tag != open_at[0] or place != open_at[2]):
            text = "".join(best[p][2] for p in range(open_at[1], open_at[2]))
            if plausible(open_at[0] - 1, text):
                found.append((open_at[0] - 1, open_at[1], open_at[2]))
            open_at = None
        if tag:
            open_at = (tag, open_at[1] if open_at else place, place + 1)
    return found


def lessons(examples: list[tuple[list[dict], list[dict]]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags to train on, from windows with known spans.

    In half of the windows with a phone number its country code is cut out, so
    that the tagger also learns numbers that the patterns don't know.
    """
    draw, rows, tags = np.random.default_rng(seed), [], []
    for pieces, spans in examples:
        for piece in pieces:
            text, tag = piece["text"], np.zeros(WINDOW, dtype=np.int64)
            for s in spans:
                first, last = max(0, s["first"] - piece["at"]), s["last"] - piece["at"]
                if last > 0:
                    tag[first:last] = s["kind"] + 1
            code = re.search(r"\+[0-9]{1,3}[ .-]+(?=[(0-9])", text)
            if code and draw.random() < 0.5:
                text = text[:code.start()] + text[code.end():]
                tag = np.concatenate([tag[:code.start()], tag[code.end():], np.zeros(code.end() - code.start(), int)])
            rows.append(codes(text, WINDOW))
            tags.append(tag)
    return np.array(rows, dtype=np.int64).reshape(-1, WINDOW), np.array(tags, dtype=np.int64).reshape(-1, WINDOW)


def drawn(pieces: Column, key: Column, most: int) -> Column:
    """At most ``most`` windows from anywhere in a text, others for each ``key``."""
    mixed = F.sort_array(F.transform(pieces, lambda p: F.struct(F.xxhash64(key, p).alias("order"), p.alias("piece"))))
    return F.transform(F.slice(mixed, 1, most), lambda m: m["piece"])


def private_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", most_examples: int = 2_000,
                  most_windows: int = 4) -> DataFrame:
    """Per document: ``key``, ``usual`` (spans of the patterns) and ``added`` (those of the tagger).

    A span has a kind (an index into ``KINDS``), its first character and its
    end.  The tagger learns from at most ``most_examples`` documents with
    windows, taken by a hash of the key, and from at most ``most_windows`` windows
    of each, drawn from the whole text.  All windows are searched.  A null text
    has no spans; repeated rows are searched alike.  Added spans never overlap those of the patterns.
    """
    def search(texts: pa.Array) -> list:
        whole = [(t or b"").decode("utf-8", "replace") for t in utf8(texts)]
        return [[[dict(zip(("kind", "first", "last"), s, strict=True)) for s in usual_spans(t)] for t in whole],
                [[{"at": a, "text": p} for a, p in windows(t)] for t in whole]]

    known = written(with_arrow_columns(docs.select(key, text), {text: "string"},
                                       f"usual array<{SPAN}>, pieces array<{PIECE}>", search, drop=(text,)),
                    "private-windows")
    sample = (known.where(F.size("pieces") > 0).orderBy(F.xxhash64(key), key).limit(most_examples)
              .select(drawn(F.col("pieces"), F.col(key), most_windows).alias("pieces"), "usual").collect())
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(*lessons([([p.asDict() for p in r["pieces"]], [s.asDict() for s in r["usual"]]) for r in sample]))

    def add(usual: pa.Array, pieces: pa.Array) -> list:
        every = [[(p["at"], p["text"]) for p in row] for row in pieces.to_pylist()]
        flat = [codes(t, WINDOW) for row in every for _, t in row]
        tags = np.concatenate([tagger.decode(np.array(flat[i:i + 512])) for i in range(0, len(flat), 512)] or [[]])
        found, done = [], 0
        for row, known_spans in zip(every, usual.to_pylist(), strict=True):
            new = reconciled(row, tags[done:done + len(row)])
            done += len(row)
            found.append([{"kind": k, "first": a, "last": b} for k, a, b in new
                          if all(b <= s["first"] or a >= s["last"] for s in known_spans)])
        return [found]

    return with_arrow_columns(known, {"usual": f"array<{SPAN}>", "pieces": f"array<{PIECE}>"},
                              f"added array<{SPAN}>", add, drop=("pieces",))

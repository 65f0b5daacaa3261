"""Corpus operators against brute force, libraries or held-out rows, with odd input."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtide.llm import (benchmarks, host_rules, lines, near_copies, pieces, private_data, quality, repeats, shards,
                         urls)
from jobtide.llm.boosting import fit
from jobtide.llm.tagger import Tagger

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[tuple[int, str | None]]:
    """Invented documents: copies, near copies, shared passages, and odd ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7)))
    backwards = lambda text: " ".join(reversed(text.split()))
    made = [" ".join(word() for _ in range(draw.randint(5, 160))) for _ in range(30)]
    long = made[3] + " " + made[4]
    changed = long.split()
    changed[7] = "other"
    passage = "\n".join(" ".join(word() for _ in range(20)) for _ in range(4))
    made += [long, long, " ".join(changed), passage + "\n" + backwards(made[1]), backwards(made[2]) + "\n" + passage, "x" * 5000,
             "A b\n" * 90, "one two three four five " * 12, "", None, " \n\t ", "\n\n", "word", "#$% & | <>" * 20, long.upper()]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with a column whose name clashes with one that operators add."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "own") for i, t in texts()],
                                 "doc_id long, text string, source string, size string").repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_shards_hold_whole_groups_evenly(docs, no_docs):
    rows = shards.balanced_shards(docs, 4).collect()
    size = {i: len((t or "").encode()) + 16 for i, t in texts()}
    assert {r.doc_id: r["size"] for r in rows} == size
    assert all(r.text_crc32 == zlib.crc32((dict(texts())[r.doc_id] or "").encode()) for r in rows)
    sums, slots, homes = [0] * 4, [[] for _ in range(4)], {}
    for r in rows:
        sums[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert homes.setdefault(dict(texts())[r.doc_id] or "", r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sums) == size[35] or max(sums) - min(sums) < 100  # the longest text may need a shard of its own
    assert shards.balanced_shards(no_docs, 4).count() == 0


def test_differencing_beats_greedy_filling():
    sizes = [8, 7, 6, 5, 4]
    places = shards.difference(sizes, 2)[:, 0]
    sums = [sum(s for s, p in zip(sizes, places, strict=True) if p == k) for k in range(2)]
    assert sorted(sums) == [14, 16]


def rules_by_hand(text: str | None) -> tuple:
    words = SPACES.findall(text or "")
    filled = [x for x in (text or "").split("\n") if SPACES.search(x)]
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(filled) - len(set(filled)), len(again),
            len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_quality_rules_measure_whole_texts(docs, no_docs):
    rows = host_rules.judged(docs).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: rules_by_hand(t) for i, t in texts()}
    assert all(not r.kept for r in rows if r.base_failed)
    assert host_rules.judged(no_docs).count() == 0


def test_rates_of_small_hosts_are_drawn_to_the_common_rate(spark):
    measures = spark.createDataFrame(
        [("bad", i < 90) for i in range(100)] + [("good", i < 2) for i in range(200)] + [("tiny", True)],
        "host string, base_failed boolean").select("*", *[F.lit(v).cast("long").alias(k) for k, v in {
            "n_words": 100, "word_chars": 500, "n_symbols": 0, "n_lines": 5, "n_dup_lines": 0}.items()])
    rate = {r["__host"]: r.rate for r in host_rules.host_rates(measures, "host").collect()}
    assert rate["bad"] > 0.8 and rate["good"] < 0.1 and rate["tiny"] < 0.9


def test_benchmark_windows_match_brute_force(spark, docs, no_docs):
    by_id = dict(texts())
    inside = by_id[5].split()
    items = [(1, " ".join(by_id[6].split()[3:30])), (2, by_id[40]), (10, "word"), (11, "two, THREE four"), (12, None),
             (13, " ".join(inside[:13])), (14, "..."), (15, " ".join(inside[:13]))]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in texts():
        words, hit, found = cut(t), set(), set()
        for item, passage in items:
            w = cut(passage)
            n = min(13, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
            at = [k for k in range(len(words) - n + 1) if tuple(words[k:k + n]) in windows]
            hit |= {k + j for k in at for j in range(n)}
            found |= {str(item)} if at else set()
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
           for r in benchmarks.contamination(docs, table).collect()}
    assert got == want
    assert benchmarks.contamination(no_docs, table).count() == 0
    left = benchmarks.decontaminated(docs, table)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if not w[3]}


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, vocabulary = SentencePieceProcessor(model_file=file), pieces.load_vocabulary(file)
    for r in pieces.encode_and_decode(docs, vocabulary).collect():
        ids = model.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == model.decode(ids)
    encoder, draw = pieces.Encoder(vocabulary), random.Random(1)
    parts = ["the", "aaa", " ", "  ", "\n", "é", "日", "😀", "▁", "ing", "\x00", "<s>", "<0x41>", "12", "==", "​"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert encoder.decode(encoder.encode(text)) == model.decode(ids)


def test_repeated_passages_of_lines_go_but_the_first(docs, no_docs):
    rows = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    by_id = dict(texts())
    assert rows[33].text == by_id[33] and rows[34].text == by_id[34].split("\n")[0]  # the passage stays in 33, after it goes
    assert rows[30].text == by_id[30] and rows[31].text == ""
    assert rows[36].text.count("A b") == 25  # as many lines as make a passage stay of one line repeated on and on
    assert rows[39].text is None and rows[10].removed_lines == 0
    assert lines.without_repeated_lines(no_docs).count() == 0


def test_documents_without_an_id_lose_passages_to_those_with_one(spark):
    passage = "\n".join(f"line {i} " + "of a shared passage " * 5 for i in range(4))
    rows = [(None, "a\n" + passage), (None, "b\n" + passage), (3, "c\n" + passage), (7, "d\n" + passage), (None, "e"), (None, None)]
    kept = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "", r.removed_lines) for r in kept) == [
        ("", 0), ("a", 4), ("b", 4), ("c\n" + passage, 0), ("d", 4), ("e", 0)]
    unnamed = lines.without_repeated_lines(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()
    assert sorted(r.removed_lines for r in unnamed) == [0, 4]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_copy_groups_match_brute_force(docs, no_docs, words, percent):
    def cut(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    sets = {i: cut(t) for i, t in texts()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, words=words, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_copies.near_copies(no_docs).count() == 0


def test_near_copies_that_miss_the_centre_are_linked(spark):
    base = [f"w{i}" for i in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 25):
        edited = list(base)
        for k in range(i % 5):
            edited[(17 * k + 5 * (i % 2)) % 120] = f"edit{k}{i // 8}"
        rows.append((i, " ".join(edited)))
    sets = {i: {tuple(t.split()[k:k + 3]) for k in range(118)} for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(table, words=3, percent=90).collect()} == root


def test_strings_that_start_earlier_are_removed(docs, no_docs):
    seen, want = set(), {}
    for i, t in texts():
        text = (t or "").encode()
        gone = bytearray(len(text))
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(text[p:p + 100])
        want[i] = (bytes(c for c, g in zip(text, gone, strict=True) if not g), len(text), sum(gone),
                   len([x for x in bytes(gone).split(b"\0") if x]))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()}
    assert got == want
    assert repeats.without_repeats(no_docs).count() == 0


def test_texts_under_one_id_are_cut_apart(spark):
    passage = "\n".join(" ".join(f"line{i}word{k}" for k in range(15)) for i in range(4))
    rows = [(1, passage), (2, "own\n" + passage), (2, "short"), (None, "late\n" + passage), (None, "brief"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lines.without_repeated_lines(table).collect()
    assert sorted((r.text or "", r.removed_lines) for r in cut) == [
        ("", 0), ("brief", 0), ("late", 4), (passage, 0), ("own", 4), ("short", 0)]
    left = repeats.without_repeats(table).collect()
    assert sorted((bytes(r.kept).decode(), r.n_removed) for r in left) == [
        ("", 0), ("brief", 0), ("late", len(passage) + 1), (passage, 0), ("own\n", len(passage)), ("short", 0)]


def test_urls_follow_rules_then_the_list(spark):
    pages = spark.createDataFrame([(1, "https://A.example.org/es/1?x"), (2, "http://example.org/en/12"), (3, "ftp://x.org"),
                                   (4, "https://www.bad.net/p/9.html#top"), (5, "https://fine.net/"), (6, None), (7, "bad.net/p/9"),
                                   (8, "https://b.com/de/")], "page_id long, url string")
    listed = spark.createDataFrame([("bad.net/p/9",), (None,)], "address string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages, listed, rules).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   2: ("example.org", "/en/12", "example.org/en/1", "block"), 3: ("x.org", "", None, "allow"),
                   4: ("www.bad.net", "/p/9.html", None, "block"), 5: ("fine.net", "/", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b.com", "/de/", "com/de/", "block")}
    assert urls.judged_urls(pages.limit(0), listed.limit(0), rules).count() == 0


def test_trees_learn_held_out_rows():
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(3000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    found = fit(rows[:2000], labels[:2000]).score(rows[2000:])
    assert ((found > 0.5) == labels[2000:]).mean() > 0.95


def test_quality_scores_tell_held_out_documents_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.scored(docs, labels.where("doc_id % 4 != 0")).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in rows]) > 0.93


def test_tagger_gradients_match_differences():
    draw = np.random.default_rng(0)
    tagger, chars, tags = Tagger(3, hidden=4), draw.integers(0, 128, (7, 5)), draw.integers(0, 3, (7, 5))
    _, grads = tagger.gradients(chars, tags)
    for name, grad in grads.items():
        at, weights = np.unravel_index(np.abs(grad).argmax(), grad.shape), tagger.weights[name]
        weights[at] += 1e-5
        more = tagger.gradients(chars, tags)[0]
        weights[at] -= 2e-5
        less = tagger.gradients(chars, tags)[0]
        weights[at] += 1e-5
        assert abs((more - less) / 2e-5 - grad[at]) < 1e-5


def test_usual_personal_data_is_found_by_the_patterns():
    # numbers and addresses here are made up for the test
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    good = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
            lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and private_data.luhn(re.sub(r"\D", "", m)),
            lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15]
    draw = random.Random(2)
    parts = ["a.b@c.de", "@", "x@y", ".", "1", "25", "256", "+1 (555) 010-2030", " ", "-", "é", "4111 1111 1111 1111", "+", "@@", "00",
             "a_b", "1.2.3.4", "(", "mail@", "host.org"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 10)))
        want = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if good[k](m[0])]
        assert private_data.usual_spans(text) == want, text


def test_personal_data_in_odd_documents(spark, docs, no_docs):
    extra = spark.createDataFrame([(100, "é call +1 (555) 010-2030 now", None, None)], docs.schema)
    rows = {r.doc_id: r for r in private_data.private_spans(docs.union(extra)).collect()}
    assert [tuple(s) for s in rows[100].usual] == [(3, 7, 24)]
    assert rows[39].usual == [] and rows[39].added == []
    assert private_data.private_spans(no_docs).count() == 0


def test_the_tagger_learns_from_whole_documents(spark, monkeypatch):
    seen, lessons = [], private_data.lessons
    monkeypatch.setattr(private_data, "lessons", lambda examples: seen.extend(examples) or lessons(examples))
    # the addresses are made up for the test
    text = "".join(f"{'plain words ' * 10}name{i}@host.example " for i in range(40))
    private_data.private_spans(spark.createDataFrame([(i, f"{i} {text}") for i in range(10)], "doc_id long, text string"), most_windows=3)
    places = [p["at"] for found, _ in seen for p in found]
    assert len(places) == 30 and min(places) < len(text) / 3 and max(places) > 2 * len(text) / 3


def test_near_copies_go_and_other_documents_without_an_id_stay(spark):
    import corpus_pipeline
    one, two, three = (" ".join(f"{w}{i}" for i in range(100)) for w in "abc")
    rows = [(None, one), (None, two + " end"), (None, three), (None, three + " end"), (4, two), (5, two + " more"), (5, "apart"), (6, None), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicates(spark, table, "").collect()]
    assert len([k for k in kept if k in rows[2:4]]) == 1
    assert sorted((k for k in kept if k not in rows[2:4]), key=str) == sorted([rows[0], rows[4], *rows[6:]], key=str)


def test_null_ids_and_empty_tables_pass_the_pipeline(spark, docs, sf001):
    import corpus_pipeline
    unnamed = " ".join(f"plain{i} words" for i in range(60))
    docs = docs.union(spark.createDataFrame([(None, unnamed, None, None)], docs.schema))
    table = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.lit(0).cast("long").alias("n_chars"))
    for start in (table, table.limit(0)):
        kept = start
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, sf001)
        assert {"doc_id", "ids", "decoded"} <= set(kept.columns)
        assert kept.count() <= start.count()
        assert kept.where("doc_id is null").count() == start.where("doc_id is null").count()

"""Hits against a brute-force search for every window."""

import hashlib
import random
import re

from tallyflow.llm import decontamination


def plain(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        w = split(item)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == w[k:k + n]:
                    hit.update(range(i, i + n))
                    names.add("" if name is None else str(name))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)


def test_hits_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    some = lambda n, k=4: " ".join(rng.choices(["Ab", "cé", "d4", "e", "f", "g"][:k], k=n))
    items = [(i, some(rng.randint(11, 30), 6)) for i in range(12)]
    items += [(20, None), (21, ""), (22, "rare word"), (23, items[0][1]), (24, "e, F; g-ab rare"), (25, some(20, 2)),
              (None, "rare word"), (None, items[1][1]), (3, items[4][1]), items[5]]
    texts = [None, "", "...", "x rare, WORD x", "rare word", items[0][1].upper() + " end"]
    texts += [some(5, 6) + " zz " + items[i % 12][1][9:] + "\n" + some(40, 6) for i in range(20)]
    texts += [some(200, 2), "word " * 500 + items[3][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, hits string")
    table = spark.createDataFrame(items, "item_id int, text string")
    expected = {i: plain(t, items) for i, t in enumerate(texts)}
    rows = lambda: {r[0]: tuple(r)[1:] for r in decontamination.contamination_report(docs, table).collect()}
    assert rows() == expected
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    assert rows() == expected
    kept = decontamination.drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[4]}


def test_passages_are_cut_from_long_documents(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    first, rest = item[:item.index(" seven")], item[item.index("seven"):]
    long = "filler words " * 300
    texts = [
        (1, f"{long}é.\n({item.upper()})\nAfter é"), (2, f"{item}! {long}end"), (3, f"{long}{item}"),
        # cutting the whole passage must not join the halves around it to another one
        (4, f"{long}{first} {item} {rest}"), (5, f"x {item}"), (6, f" {long}\n"), (7, None),
    ]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts], "doc_id int, text string, n_chars int")
    items = spark.createDataFrame([(1, item), (2, "short passage")], "item_id int, text string")
    for block in (decontamination.BLOCK_CHARS, 20):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        kept = decontamination.drop_contaminated(docs, items)
        got = {r.doc_id: r.text for r in kept.collect()}
        assert got == {
            1: f"{long}é.\n(…)\nAfter é", 2: f"…! {long}end", 3: f"{long}…",
            4: f"{long}{first} … {rest}", 6: f" {long}\n", 7: None}
        assert {r.doc_id: r.n_chars for r in kept.collect()} == {i: len(t or "") for i, t in got.items()}
        assert {r.n_hit for r in decontamination.contamination_report(kept, items).collect()} == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.contamination_report(docs, none).first().n_hit == 0
    assert decontamination.contamination_report(docs.limit(0), none).count() == 0

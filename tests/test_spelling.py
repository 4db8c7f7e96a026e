"""Spelling suggestions against a plain loop over all pairs of words."""

import random

from tallyflow.operators.spelling import spelling_suggestions


def edits(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    out |= {a + c + b for a, b in cuts for c in alphabet} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return out - {word}


def test_suggestions_are_those_of_a_plain_loop(spark):
    rng = random.Random(1)
    alphabet = "ab\u00e9\U0001f600"
    words = {"".join(rng.choices(alphabet, k=rng.randint(1, 5))): rng.choice([1, 2, 10, 20, 20, 300]) for _ in range(400)}
    expected = set()
    for word, total in words.items():
        near = [(-words[v], v) for v in edits(word, alphabet) if words.get(v, 0) >= 10 * total]
        if near:
            n, suggestion = min(near)
            expected.add((word, total, suggestion, -n))
    totals = spark.createDataFrame(list(words.items()), "word string, total bigint")
    got = [tuple(r) for r in spelling_suggestions(totals).collect()]
    assert len(got) == len(expected) > 50 and set(got) == expected
    assert spelling_suggestions(totals.limit(0)).count() == 0

"""Word hashes."""

import pyarrow as pa

from tallyflow.llm.text_batches import WordHasher, slices


def test_equal_words_and_only_those_share_a_hash():
    # the two made-up patterns differ in every letter, yet powers modulo 2^64 can't tell them apart
    pattern, other = "a", "b"
    for _ in range(11):
        pattern, other = pattern + other, other + pattern
    words = [pattern, other, pattern.upper(), "x" * (3 << 20), "x" * (3 << 20) + "y", "a", "b", "A", pattern]
    hasher = WordHasher(fold_case=True)
    hashes = [h for texts in slices(pa.array([" ".join(words), pattern])) for h in hasher.index(texts).hashes.tolist()]
    lower = [w.lower() for w in words + [pattern]]
    assert len(hashes) == len(lower)
    for a, h in zip(lower, hashes):
        assert [g == h for g in hashes] == [b == a for b in lower]

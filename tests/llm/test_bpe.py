"""Byte-level BPE against an independent tokenizer library, and as an exact round trip."""

import base64
import os
import random
from collections import Counter

import pyarrow as pa
import tiktoken

from tallyflow.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS = [
    None, "", " ", "   ", "a", " a", "it's  we'll\n\n x", "tab\t\tend ", "a b c　 d e",
    "Ünïcode é è à la carte", "日本語 テキスト", "emoji 👩‍👩‍👧 ok", "<|endoftext|> 123 4567,89",
    "x" * 5000, "abcthe" * 400 + "ing" * 50, "the " * 3000, "\r\n\x00\x85 z", "same text", "same text",
]


def _library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return path, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    path, library = _library()
    rows = [(i, t, "x", [1]) for i, t in enumerate(TEXTS)] + [(0, "again", "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string, ids array<int>")
    got = Counter((r.doc_id, tuple(r.ids), r.text)
                  for r in bpe.decode(bpe.encode(docs, path), path).collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or "")), t or "") for i, t, *_ in rows)


def test_many_words_at_once_get_the_ids_of_one_at_a_time():
    path, library = _library()
    ranks, rng = bpe.read_ranks(path), random.Random(4)
    words = [bytes(rng.choice("abcdetin é".encode()) for _ in range(rng.randint(1, 80))) for _ in range(3000)]
    words += [b"a" * size for size in range(1, 80)]
    merges = bpe.Merges(ranks)
    assert merges.ids(words).to_pylist() == [bpe.merge_word(ranks, w) for w in words]
    assert merges.ids([]).to_pylist() == []


def test_ids_are_right_after_words_were_forgotten(monkeypatch):
    path, library = _library()
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(bpe, "RUN_BYTES", 40)
    texts = [t for t in TEXTS if t] * 2
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found = [ids for b in bpe.encoded([batch], bpe.Merges(bpe.read_ranks(path))) for ids in b["ids"].to_pylist()]
    assert found == [library.encode_ordinary(t) for t in texts]


def test_empty_table(spark):
    path, _ = _library()
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.token_digests(docs, path).count() == 0

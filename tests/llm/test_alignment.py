"""Aligned tokens against a comparison of all token ends."""

import bisect
import functools
import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm import alignment
from tests.llm.rows import SCHEMA, documents

NUMBERS = st.lists(st.integers(0, 90), unique=True).map(sorted)


@settings(max_examples=200, deadline=None)
@given(NUMBERS, NUMBERS, st.integers(0, 60))
def test_common_ends(left, right, shared):
    left, right = ([*x, *range(100, 100 + shared), 200] for x in (left, right))
    i, j = alignment.common_ends(np.array(left), np.array(right))
    assert list(zip(i.tolist(), j.tolist(), strict=True)) == [
        (left.index(x), right.index(x)) for x in left if x in right]


@functools.cache
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True  # their names are plain text here
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def tokens(text):
    """(id, end) of all tokens on both sides, or nothing where they don't spell the text."""
    a, b = tokenizers()
    shown = {c: n for n, c in enumerate(alphabet())}
    sides = [[(i, bytes(shown[c] for c in a.id_to_token(i)))
              for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
               else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
    if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
        return [], []
    return [list(zip([i for i, _ in side], np.cumsum([len(x) for _, x in side]).tolist(), strict=True))
            for side in sides]


def alphabet():
    """The character that stands for each byte."""
    hidden, characters = 256, []
    for b in range(256):
        seen = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        characters.append(chr(b) if seen else chr(hidden))
        hidden += not seen
    return characters


def test_alignment(spark):
    rows = documents()
    rows += [(900 + i, text, None, None, None, None) for i, text in enumerate(
        ["▁ marked", "two  blanks ", "\ttab\nline", "naïve 中文 🙂 text", "a<|endoftext|>b", "</s> <s>", "x" * 700])]
    links, expected = Counter(), []
    for doc_id, text, *_ in rows:
        a, b = tokens(text or "")
        by_end = {q: j for j, q in b}
        linked = [(i, by_end[p]) for i, p in a if p in by_end]
        ends = sorted({p for _, p in a} & set(by_end))
        members = [[[] for _ in ends] for _ in range(2)]
        for side, group in zip((a, b), members, strict=True):
            for i, p in side:
                group[bisect.bisect_left(ends, p)].append(str(i))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(*members, strict=True)]
        links.update(linked)
        expected.append((doc_id, len(a), len(b), len(groups), linked,
                         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    wanted = Counter((*row[:4], len(row[4]), sum(links[x] == highest[x[1]] for x in row[4]),
                      sum(links[x] for x in row[4]), row[5]) for row in expected)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert Counter(map(tuple, alignment.alignment_report(docs).collect())) == wanted
    found = alignment.align_tokens(docs).where("doc_id = 902").first()
    a, b = tokens("\ttab\nline")
    assert ([i for i, _ in a], [i for i, _ in b]) == (found.a_ids, found.b_ids)
    assert [a[i][1] for i in found.a_last] == [b[j][1] for j in found.b_last] != []


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert alignment.alignment_report(empty).count() == alignment.align_tokens(empty).count() == 0

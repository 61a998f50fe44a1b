"""Coders and encoders on generated input."""

import os
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm import byte_bpe, packing, pieces

PARTS = [*"ab the ing \n\t▁é中½0'sS.,\x00\xa0🙂", "<|endoftext|>", "<|end"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS)).map("".join), min_size=1, max_size=5)


def parts(ids, ends):
    return [x.tolist() for x in np.split(ids, ends[:-1])]


@pytest.fixture(scope="module")
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    content = byte_bpe.read_vocabulary()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return (content, Tokenizer.from_str(content), model,
            sentencepiece.SentencePieceProcessor(model_proto=model))


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_ids_equal_the_libraries(libraries, texts):
    content, tokenizer, model, library = libraries
    assert parts(*byte_bpe.encoder(content)(texts)) == [
        x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert parts(*pieces.encode_texts(texts, model)) == library.encode(texts)


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 200)))
def test_plan_fills_sequences_without_overlap(counts):
    used = {}
    for length, rank, each, first, offset in packing.plan_best_fit(counts, 40).tolist():
        later = [r for n, r, *_ in packing.plan_best_fit(counts, 40).tolist() if n == length and r > rank]
        for k in range(min(later, default=counts[length]) - rank):
            used.setdefault(first + k // each, []).append((offset + k % each * length, length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for placed in used.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 40

"""Operators over documents against brute force on small rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from homeledger.llm import copies, ngrams, packing, pieces, quality, repeats, shards
from tests.llm.rows import SCHEMA, Groups, documents, sentence


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def counted(df):
    return Counter(tuple(row) for row in df.collect())


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, first, len(ids), i == first, sha) for i in ids)
    assert counted(copies.copy_groups(docs)) == expected
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_shards_are_even_and_mixed(docs, rows):
    found = shards.interleave_sources(docs, shards=4).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    source = {r[0]: r[3] or "" for r in rows if r[0] is not None}
    for name, n in Counter(source.values()).items():
        in_first = sum(source.get(r.doc_id) == name for r in found if r.shard == 0)
        assert abs(in_first - n / 4) <= 2


def test_small_sources_are_spread_over_the_shards(spark):
    rows = [(i, "text", "large" if i < 800 else f"small {i}") for i in range(1_200)]
    found = shards.interleave_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=8)
    small = Counter(r.shard for r in found.collect() if r.doc_id >= 800)
    assert len(small) == 8 and max(abs(n - 50) for n in small.values()) <= 25


def test_repeated_strings_are_cut(docs, rows, monkeypatch):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for row, text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        left = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[row[0], len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()] += 1
    assert counted(repeats.repeat_report(docs)) == expected
    monkeypatch.setattr(repeats, "MOST_VARIANTS", 1)  # the way for anchors with many variants
    assert counted(repeats.repeat_report(docs)) == expected


def test_documents_lose_only_what_repeats(spark):
    draw = random.Random(9)
    shared = "é".join(sentence(draw, 8) for _ in range(6))  # over 200 bytes, cut within characters
    rows = [(1, f"keep � this {shared[:-1]}é end", "a", 7), (2, f"è{shared}è�", None, None),
            (3, "� alone", "b", 7), (4, None, "c", None), (5, f"ü{shared}", "a", 0)]
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for row, text in zip(rows, texts, strict=True):
        gone = {k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(i, i + 200)}
        left, at = "", 0
        for character in row[1] or "":
            size = len(character.encode())
            left += character if gone.isdisjoint(range(at, at + size)) else ""
            at += size
        expected.append((row[0], left, row[2], len(left)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_chars int")
    assert expected[0][1].startswith("keep � this ") and len(expected[1][1]) < 10
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == expected


def test_stages_return_their_rows_as_they_were(spark, docs, rows):
    """Columns may have any names, those that the stages use themselves included."""
    names = ["_hash", "_plain", "_sha", "_row", "_score", "score", "_gone_id", "keep_id"]
    wide = docs.selectExpr("doc_id", "text", *(f"doc_id + {i} as {name}" for i, name in enumerate(names)))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    whole = counted(wide)
    assert counted(quality.keep_good(wide, labels)) == whole
    texts = {row[0]: row[1] for row in rows}
    one_each = copies.drop_copies(wide).collect()
    assert counted(copies.drop_copies(wide)) <= whole
    assert Counter(re.sub("[\x20\x09-\x0D]+", " ", r.text or "") for r in one_each) == Counter(
        {re.sub("[\x20\x09-\x0D]+", " ", t or "") for t in texts.values()})
    near = {r.doc_id for r in ngrams.near_copies(wide).where("not kept").collect()}
    assert counted(ngrams.drop_near_copies(wide)) == Counter(
        {row: n for row, n in whole.items() if row[0] not in near})


def test_scores_do_not_depend_on_other_texts():
    network = quality.ByteNetwork.fresh(8, 1)
    texts = [b"", b"abc", b"some longer text", b"", b"x" * 9_000]
    assert np.allclose(network.score(texts), [network.score([t])[0] for t in texts], atol=1e-9)


def test_repeats_are_found_beside_a_long_text(spark):
    draw = random.Random(5)
    long, passage = ("".join(draw.choices("abcdefgh", k=k)) for k in (1_100_000, 300))
    first = spark.createDataFrame([(1, long + passage), (2, "short")], "doc_id long, text string")
    second = spark.createDataFrame([(3, f"{passage} end")], "doc_id long, text string")
    docs = first.coalesce(1).union(second.repartition(2))  # not in one batch with the long text
    assert {r.doc_id: r.n_removed for r in repeats.repeat_report(docs).collect()} == {1: 300, 2: 0, 3: 300}


def test_maximal_repeats_have_all_occurrences():
    shared = "".join(chr(97 + i * i % 23) for i in range(230)).encode()
    segments = [b"x" + shared + b"1", b"y" + shared + b"2", b"z" + shared[:210] + b"3"]
    owner, start, common = repeats.suffix_array(segments)
    left = np.array([segments[o][s - 1] if s else -1 for o, s in zip(owner, start, strict=True)])
    found = {(n, frozenset(zip(owner[a:b + 1].tolist(), start[a:b + 1].tolist(), strict=True)))
             for n, a, b in repeats.repeat_groups(common, left)}
    assert (210, frozenset({(0, 1), (1, 1), (2, 1)})) in found
    assert (230, frozenset({(0, 1), (1, 1)})) in found


def test_near_copies(docs, rows):
    sets = []
    for row in rows:
        words = (row[1] or "").encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, groups = Counter(), Groups(len(rows))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * len(sets[a] | sets[b]) and None not in (rows[a][0], rows[b][0]):
                links.update((a, b))
                groups.join(a, b)
    expected = Counter()
    for i, row in enumerate(rows):
        first = min((rows[j][0] for j in range(len(rows)) if groups.find(j) == groups.find(i)
                     and rows[j][0] is not None), default=None)
        expected[row[0], first, links[i], row[0] == first] += 1
    assert counted(ngrams.near_copies(docs)) == expected
    assert ngrams.drop_near_copies(docs).columns == docs.columns


def test_packing_places_every_token_once(docs, rows, encode):
    found = packing.pack_documents(docs, capacity=64).collect()
    expected, tokens = Counter(), Counter()
    for row in rows:
        ids = np.array([*encode(row[1]), 2], "<u4")
        start = 0
        for piece, stop in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            part = ids[start:stop]
            expected[row[0], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
            tokens[row[0], piece, start, len(part), tuple(part.tolist())] += 1
            start = stop
    assert Counter((*r[:4], tuple(r.ids)) for r in found) == tokens
    report = packing.packing_report(docs, capacity=64).collect()
    assert Counter(tuple(r)[:5] for r in report) == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(r.length for r in found) / 64 * 1.02 + 1


def test_sentence_pieces_match_the_library(docs, rows):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected, encoded = Counter(), Counter()
    for row in rows:
        ids = library.encode(row[1] or "")
        listed, text = ",".join(map(str, ids)), library.decode(ids)
        encoded[row[0], tuple(ids), text] += 1
        expected[row[0], len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                 hashlib.sha256(text.encode()).hexdigest()] += 1
    assert counted(pieces.piece_report(docs)) == expected
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in pieces.piece_ids(docs).collect()) == encoded


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.9 * len(scored) > 0


def test_quality_without_labels(spark, docs, rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_quality(docs, none).collect()
    assert len(scored) == len(rows) and {r.score for r in scored} == {0.5}
    assert quality.keep_good(docs, none).columns == docs.columns


def test_common_phrases_alone_repeat_nothing(spark):
    """Strings around a common phrase are only counted where more than the phrase is equal."""
    draw = random.Random(8)
    phrase, passage = b"a phrase that stands in very many texts", bytes(draw.choices(range(97, 123), k=210))
    texts = [bytes(draw.choices(range(97, 123), k=120)) + phrase + bytes(draw.choices(range(97, 123), k=120))
             for _ in range(40)] + [b"one " + passage, b"two " + passage]
    segments = spark.createDataFrame([(7, n, t) for n, t in enumerate(texts)],
                                     "key long, segment long, bytes binary")
    assert sorted(r.segment for r in repeats._with_long_repeats(segments).collect()) == [40, 41]

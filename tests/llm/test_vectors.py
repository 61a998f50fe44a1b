"""Vector codes and inner products against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from homeledger.llm import products
from homeledger.llm.products import top_products
from homeledger.llm.vector_codes import Slices, compress_vectors, compression_report
from homeledger.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (700, 8))
    vectors[300:400] = vectors[5] + draw.normal(0, 0.001, (100, 8)).round(3)
    rows = [(3 * i, v.tolist(), None if i % 9 == 0 else i % 4, "own") for i, v in enumerate(vectors)]
    rows += [(9_000 + i, rows[7][1], 1, "own") for i in range(80)]
    rows += [rows[2], rows[600], (1, None, 1, None), (2, [0.1, None] * 4, 1, None), (4, [float("nan")] * 8, 1, None),
             (5, [float("inf")] * 8, None, None), (8_000, [0.5] * 4, 3, None), (None, rows[9][1], 2, None)]
    return rows


def whole(rows, scale):
    return [(i, np.floor(np.array(v) * scale).astype(int), label) for i, v, label, _ in rows
            if v and None not in v and np.isfinite(v).all()]


def test_slices_find_the_nearest_entry():
    draw = np.random.default_rng(1)
    for size, spread in ((1, 50), (70, 3), (256, 400)):
        entries, parts = draw.integers(-spread, spread, (size, 5)), draw.integers(-spread, spread, (500, 5))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        entry, least = Slices(entries).nearest(parts)
        assert (entry == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_compression(spark, rows):
    kept = whole(rows, 1024)
    even = [(i, v, label) for i, v, label in kept if len(v) == 8]
    ids = sorted({i for i, *_ in even if i is not None})[:256]
    entries = {i: v for i, v, _ in even}
    books = [np.array([entries[i][2 * p:2 * p + 2] for i in ids]) for p in range(4)]
    matrix = np.array([v for _, v, _ in even])

    def assign():
        for p, book in enumerate(books):
            distance = ((matrix[:, None, 2 * p:2 * p + 2] - book) ** 2).sum(axis=2)
            yield p, distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(4):
        for p, nearest, _ in assign():
            for entry in set(nearest.tolist()):
                books[p][entry] = matrix[nearest == entry, 2 * p:2 * p + 2].sum(axis=0) // (nearest == entry).sum()
    found = list(assign())
    codes = ["".join(f"{x[n]:02x}" for _, x, _ in found) for n in range(len(even))]
    errors = sum(x for *_, x in found).tolist()
    by_label = defaultdict(int)
    for (*_, label), error in zip(even, errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    expected = Counter((i, code, error, by_label[label], digest)
                       for (i, _, label), code, error in zip(even, codes, errors, strict=True))
    expected[8_000, None, None, by_label[3], digest] += 1  # too short to be coded
    report = compression_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert Counter(map(tuple, report.collect())) == expected


@pytest.mark.parametrize("floats, factor", [(1 << 21, 1), (1_000, 1), (1_000, 2 ** 20)])
def test_highest_products(spark, rows, monkeypatch, floats, factor):
    monkeypatch.setattr(products, "SHARD_FLOATS", floats)
    monkeypatch.setattr(products, "QUERY_FLOATS", floats // 2)
    vectors = {(i, tuple(v * factor)) for i, v, _ in whole(rows, 256) if i is not None}
    expected = []
    for query, asked in sorted(vectors):
        if query % 50 == 0:
            scores = sorted((-int(np.dot(asked, v)), i) for i, v in vectors if i != query and len(v) == len(asked))
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    table = spark.createDataFrame(rows, SCHEMA).select("vec_id", whole_numbers("embedding", 256).alias("vector"))
    table = table.selectExpr("vec_id", f"transform(vector, x -> x * {factor}L) as vector", "'own' as rank")
    found = top_products(table.where("vec_id % 50 = 0"), table)
    assert sorted(map(tuple, found.collect())) == expected


def test_few_or_no_vectors(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert compression_report(empty).count() == 0
    codes, books = compress_vectors(spark.createDataFrame(rows[-8:-2], SCHEMA))
    assert {r.error for r in codes.collect()} == {0} and books.shape == (4, 2, 2)
    table = spark.createDataFrame(rows[:3], SCHEMA).selectExpr("vec_id", "array(vec_id, 1L) as vector")
    assert top_products(table, table).count() == 6
    assert top_products(table.limit(0), table.limit(0)).count() == 0

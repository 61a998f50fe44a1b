"""Vectors, components and URL lists against brute force."""

import datetime
from collections import Counter

import numpy as np

from homeledger.llm.components import connected
from homeledger.llm.neighbours import SmallWorld, near_vectors
from homeledger.llm.url_lists import judge_captures
from tests.llm.rows import Groups


def test_near_vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + draw.normal(0, 0.06, 8)).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0),
             (204, [0.0] * 8, 0), (205, [float("nan")] * 8, 0), (206, [1.0, None] * 4, 0),
             (207, rows[0][1][:5], 0), (None, rows[0][1], 0), (208, [], 1)]
    good = [i for i, (key, v, label) in enumerate(rows) if key is not None and label is not None
            and v and None not in v and np.isfinite(v).all() and any(v)]
    links, groups = Counter(), Groups(len(rows))
    for a in good:
        for b in good:
            x, y = rows[a][1], rows[b][1]
            if b < a and rows[a][2] == rows[b][2] and len(x) == len(y) and (
                    np.dot(x, y) >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y)):
                links.update((a, b))
                groups.join(a, b)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    expected = Counter((r[0], links[i], rows[groups.find(i)][0]) for i, r in enumerate(rows))
    assert sum(links.values()) > 100
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in found.collect()) == expected


def test_graph_search_leaves_full_beams_to_the_comparison():
    draw = np.random.default_rng(8)
    vectors = np.concatenate([draw.normal(size=(900, 16)),
                              draw.normal(size=16) + draw.normal(0, 0.01, (300, 16))])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = SmallWorld(vectors)
    query, node, _, crowded = graph.near(vectors, 0.98, 0.99)
    pairs = set(zip(query.tolist(), node.tolist()))
    for i, j, _ in graph.compare(vectors, crowded, 0.98):
        pairs |= set(zip(i.tolist(), j.tolist()))
    assert set(crowded.tolist()) >= set(range(900, 1200))
    assert len(pairs) >= 0.98 * (vectors @ vectors.T >= 0.98).sum()


def test_many_near_equal_vectors_among_others(spark):
    """One crowd of near-equal vectors, pairs outside it, and several shards."""
    draw = np.random.default_rng(3)
    crowd = draw.normal(size=12) + draw.normal(0, 0.12, (700, 12))
    single = draw.normal(size=(500, 12))
    vectors = np.concatenate([crowd, single, single[:200] + draw.normal(0, 0.1, (200, 12))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    np.fill_diagonal(near, False)
    groups = Groups(len(vectors))
    for a, b in np.argwhere(near):
        groups.join(int(a), int(b))
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())],
                                 "vec_id long, embedding array<double>, label int")
    for shard_rows in (8_192, 400):
        found = sorted((r.vec_id, r.n_links, r.component_id)
                       for r in near_vectors(rows, shard_rows=shard_rows).collect())
        assert found == [(i, near[i].sum(), groups.find(i)) for i in range(len(vectors))]


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_components(spark):
    draw = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 300, (200, 2))]
    links += [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    groups = Groups(600)
    for a, b in links:
        groups.join(a, b)
    nodes = {x for a, b in links if a != b for x in (a, b)}
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, groups.find(x)) for x in nodes)


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)
    changes = [("spam.org", "a", "block", "add", day(10)), ("spam.org", "a", "block", "add", day(20)),
               ("spam.org", "a", "block", "remove", day(100)), ("ok.spam.org", "b", "allow", "add", day(50)),
               ("gone.net", "a", "block", "remove", day(1)), (None, "a", "block", "add", day(1))]
    captures = [(1, "http://x.spam.org/a", day(9)), (2, "http://x.SPAM.org./a", day(10)),
                (3, "https://u@spam.org:80?q", day(99)), (4, "http://spam.org", day(100)),
                (5, "http://ok.spam.org/", day(49)), (6, "http://ok.spam.org/", day(60)),
                (7, "http://notspam.org/", day(60)), (8, None, day(60)), (9, "http://spam.org", None),
                (10, "no url", day(60)), (3, "https://u@spam.org:80?q", day(99)),
                (11, "http://gone.net/", day(60))]
    found = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "domain string, list_name string, kind string, change string, "
                                       "changed_at timestamp")).collect()
    assert len(found) == len(captures)
    assert sorted(r.page_id for r in found if r.blocked) == [2, 3, 3, 5]
    assert {(r.n_block, r.n_allow) for r in found if r.page_id == 6} == {(1, 1)}


def test_captures_without_entries_and_entries_without_captures(spark):
    captures = spark.createDataFrame([(1, "http://spam.org", datetime.datetime(2026, 1, 9))],
                                     "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([("spam.org", "a", "block", "add", datetime.datetime(2026, 1, 1))],
                                    "domain string, list_name string, kind string, change string, "
                                    "changed_at timestamp")
    assert [r.blocked for r in judge_captures(captures, changes.limit(0)).collect()] == [False]
    assert judge_captures(captures.limit(0), changes).count() == 0

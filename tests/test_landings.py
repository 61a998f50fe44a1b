"""Messages are landed once, wherever a consumer group starts."""

import datetime
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.operators.messages import route_messages
from homeledger.plans import stream_jobs
from homeledger.streaming.landings import Range, current_ranges, missing_ranges

RANGES = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30), st.integers(0, 9)), max_size=8).map(
    lambda found: [Range(p, a, a + n, f"{i:02d}") for i, (p, a, n) in enumerate(found) if n])


def offsets(ranges):
    return [(r.topic_partition, o) for r in ranges for o in range(r.first, r.stop)]


@settings(max_examples=200, deadline=None)
@given(RANGES, RANGES)
def test_the_newest_landing_counts_and_gaps_are_found(log, wanted):
    newest = {place: r.landing for r in log for place in offsets([r])}
    current = current_ranges(log)
    assert Counter(offsets(current)) == Counter(newest.keys())
    assert {place: r.landing for r in current for place in offsets([r])} == newest
    assert set(offsets(missing_ranges(wanted, current))) == set(offsets(wanted)) - set(newest)


def test_a_group_that_is_set_back_gets_every_message(spark, scratch_dir):
    day = lambda n: datetime.datetime(2026, 9, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)
    late = {7: 1}  # published before its neighbours
    rows = [(p, o, day(late.get(o, 5 * o)), None, b'{"city": "Elm %d"}' % o) for p in (0, 1) for o in range(12 - 8 * p)]
    topic = "topic_partition int, message_offset long, published_at timestamp, message_key binary, message_value binary"
    spark.createDataFrame(rows, topic).write.parquet(f"{scratch_dir}/topic_messages.parquet")

    def commit(offset, at):
        commits = "consumer_group string, topic_partition int, committed_offset long, committed_at timestamp"
        spark.createDataFrame([("bronze_loader", 0, offset, day(at))], commits).write.mode("append").parquet(
            f"{scratch_dir}/offset_commits.parquet")

    def places(found):
        found = found.collect()
        assert all(r.city == f"Elm {r.message_offset}" and r.feed == "listing" for r in found)
        return sorted((r.topic_partition, r.message_offset) for r in found)

    second = [(1, o) for o in range(4)]
    commit(9, 1)
    assert places(stream_jobs.resume_ingest(spark, scratch_dir)) == [(0, o) for o in range(9, 12)] + second
    commit(3, 2)
    assert places(stream_jobs.resume_ingest(spark, scratch_dir)) == [(0, o) for o in range(3, 12)] + second
    assert places(stream_jobs.resume_ingest(spark, scratch_dir)) == [(0, o) for o in range(3, 12)] + second
    assert places(stream_jobs.resume_ingest(spark, scratch_dir, own_commits=True)) == []

    # day 30 is offset 6 in partition 0; partition 1 ends before
    replayed = [(0, o) for o in range(6, 12)]
    assert places(stream_jobs.replay_from_time(spark, scratch_dir)) == replayed
    assert places(stream_jobs.replay_from_time(spark, scratch_dir)) == replayed
    earlier = stream_jobs.replay_from_time(spark, scratch_dir, moment="2026-09-11 00:00:00+00:00")
    assert places(earlier) == [(0, o) for o in range(2, 12)] + [(1, 2), (1, 3)]
    assert places(stream_jobs.resume_ingest(spark, scratch_dir)) == [(0, o) for o in range(3, 12)] + second


def test_replayed_messages_equal_those_of_the_topic(spark, small_dir):
    routed = route_messages(spark.read.parquet(f"{small_dir}/topic_messages.parquet"))
    found = stream_jobs.replay_from_time(spark, small_dir)
    assert found.count() > 0
    key = ["topic_partition", "message_offset"]
    columns = [*key, "feed", "city", "price", "series_id", "value"]
    wanted = routed.join(found.select(*key), key, "left_semi")
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(tuple, wanted.select(columns).collect()))

"""Stored tables and job state under replacement, late rows and unreadable messages."""

from pyspark.sql import functions as F

from homeledger.operators.messages import route_messages
from homeledger.operators.partials import listing_partials
from homeledger.operators.staging import stage_listings
from homeledger.plans.incremental import PartialState, fold_landed_files
from homeledger.plans.store import TableStore
from homeledger.session import checkpoint_root
from homeledger.sources import tables
from homeledger.sources.landed_files import landed_files


def test_a_held_result_survives_a_replacement(spark, scratch_dir):
    store = TableStore(spark, scratch_dir, "versions")
    first = store.replace("numbers", spark.range(5), inputs="one")
    second = store.replace("numbers", spark.range(9), description="It's a test")
    assert (first.count(), second.count(), store.read("numbers").count()) == (5, 9, 9)
    assert spark.table("versions.numbers").count() == 9 and store.built_from("numbers") == "-"


def test_state_lies_in_the_configured_folder(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_the_marts_follow_every_change_of_the_landed_files(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/landed files/records"  # a blank in the path is encoded by Spark
    records = tables.listing_records(spark, small_dir)
    state = PartialState(spark, f"{scratch_dir}/partials")

    def write(name, rows):
        rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/run={name}")

    def folded():
        found = fold_landed_files(state, landed_files(spark, folder))
        whole = listing_partials(stage_listings(spark.read.parquet(folder)))
        rows = [sorted(([x if not isinstance(x, float) else round(x, 6) for x in r] for r in df.collect()),
                       key=repr) for df in (found.select(*whole.columns), whole)]
        assert rows[0] == rows[1]
        return state.current()

    part = F.pmod(F.hash("street", "price"), F.lit(3))
    for n in range(3):
        write(n, records.where(part == n))
    first = folded()
    assert folded() == first
    corrected = F.when(F.col("price").isNotNull(), F.lit("999")).alias("price")
    write(1, records.where(part == 1).select(*records.drop("price").columns, corrected))  # as many rows
    second = folded()
    assert second != first
    # only the replaced file was read again
    assert {r.version for r in state.read(second, "ledger").collect()} == {first, second}
    assert state.read(second, "files").select("landed_file").distinct().count() == 1
    write(2, records.limit(0))
    write(3, records.limit(40))
    folded()


def test_no_message_stops_ingestion(spark):
    # made-up messages that a JSON reader or a UTF-8 writer stumbles over
    values = [b'{"city":"\\ud800"}', b'{"a":' + b"[" * 100_000 + b"]" * 100_000 + b"}",
              b'{"price":' + b"9" * 5_000 + b',"tags":[1]}', b'{"city":"Harrow Bay"}']
    messages = spark.createDataFrame([(0, i, bytearray(v)) for i, v in enumerate(values)],
                                     "topic_partition int, message_offset long, message_value binary")
    found = {r.message_offset: r for r in route_messages(messages).collect()}
    assert [found[i].feed for i in range(4)] == ["rejected", "rejected", "listing", "listing"]
    assert found[2].price == "9" * 5_000

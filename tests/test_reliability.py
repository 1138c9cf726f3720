"""Repeated runs, neighbouring folders and misleading inputs must not change results."""

import datetime as dt
from pathlib import Path

import pytest

from tripline.plans import publish
from tripline.sources.keyed import read_latest, snapshot_path, upsert_batch
from tripline.sources.tables import read_zone_lookup
from tripline.streaming import running_totals, speed_layer as sl
from tripline.streaming.topic import message_stream

MESSAGES = "msg_offset bigint, published_at timestamp_ntz, payload string"


def message(offset, fare, vendor=1):
    """A message made up for the test."""
    return offset, dt.datetime(2023, 2, 1), f'{{"VendorID": {vendor}, "fare_amount": {fare}}}'


@pytest.mark.parametrize("as_file", [False, True])
def test_a_stream_leaves_neighbouring_folders_alone(spark, scratch_dir, as_file):
    for name, fare in (("topic", 5), ("topic_old", 100), ("topi", 1000)):
        rows = spark.createDataFrame([message(0, fare)], MESSAGES).coalesce(1)
        rows.write.parquet(f"{scratch_dir}/{name}")
        if as_file:
            next(Path(scratch_dir, name).glob("part-*.parquet")).rename(f"{scratch_dir}/{name}.parquet")
    outputs = sl.Outputs(f"{scratch_dir}/out")
    sl.run_once(spark, message_stream(spark, f"{scratch_dir}/topic" + ".parquet" * as_file), outputs)
    assert [tuple(r) for r in sl.read_vendor_totals(spark, outputs).collect()] == [(1, 5.0)]


def test_a_second_publish_continues_the_offsets(spark, scratch_dir):
    silver, topic = f"{scratch_dir}/silver", f"{scratch_dir}/topic"
    from tripline.schemas import silver_schema

    names = [f.name for f in silver_schema().fields]
    rows = spark.range(60).selectExpr("id as VendorID", *[f"null as {n}" for n in names if n != "VendorID"])
    rows.select(*[rows[f.name].cast(f.dataType) for f in silver_schema().fields]).write.parquet(silver)
    for seed in (1, 2):
        assert publish.publish_sample(spark, silver, topic, 50, seed) == 50
    assert sorted(r[0] for r in spark.read.parquet(topic).select("msg_offset").collect()) == list(range(100))


def test_land_command_fails_if_a_file_does(spark, scratch_dir):
    from tripline.__main__ import main

    rows = [("a", Path(scratch_dir, "missing/a").as_uri(), "trips", None)]
    spark.createDataFrame(rows, "file_name string, url string, dataset string, period string").write.parquet(f"{scratch_dir}/m")
    assert main(["land", "--manifest", f"{scratch_dir}/m", "--raw", f"{scratch_dir}/raw", "--receipts", f"{scratch_dir}/r"]) == 1


def test_zone_csv_columns_are_found_by_name(spark, scratch_dir):
    path = Path(scratch_dir, "zones.csv")
    path.write_text("Zone,extra,service_zone,LocationID,Borough\nAstoria,x,Boro Zone,7,Queens\n")
    assert [tuple(r) for r in read_zone_lookup(spark, str(path)).collect()] == [(7, "Queens", "Astoria", "Boro Zone")]


def test_keyed_table_reads_a_snapshot_and_later_batches(spark, scratch_dir):
    path, expected = f"{scratch_dir}/keyed", {}
    for batch in range(8):
        rows = [(k, batch * 10.0 + k) for k in range(batch % 3 + 1)]
        expected.update(rows)
        upsert_batch(spark.createDataFrame(rows, "k long, v double"), batch, path, ["k"], every=3)
        assert dict(map(tuple, read_latest(spark, path, ["k"]).collect())) == expected
    assert sorted(p.name for p in Path(snapshot_path(path)).glob("through*")) == ["through_batch=2", "through_batch=5"]


def test_snapshots_of_an_empty_keyed_table(spark, scratch_dir):
    path, schema = f"{scratch_dir}/keyed", "k long, v double"
    for batch in range(3):
        upsert_batch(spark.createDataFrame([(1, 2.0)] * (batch == 2), schema), batch, path, ["k"], every=1)
        assert read_latest(spark, path, ["k"], f"{schema}, batch_id long").count() == (batch == 2)


def test_a_replayed_batch_keeps_running_totals(spark, scratch_dir):
    outputs = sl.Outputs(f"{scratch_dir}/out")
    write = running_totals.add_batch(outputs, block_size=2)
    batch = lambda first: spark.createDataFrame([(first + k, 1 + k % 2, 1.0 + k) for k in range(5)], running_totals.ACCEPTED_SCHEMA)
    for batch_id in (0, 1, 1, 2):
        write(batch(5 * batch_id), batch_id)
    total, expected = {}, []
    for offset in range(15):
        k = offset % 5
        total[1 + k % 2] = total.get(1 + k % 2, 0) + 1.0 + k
        expected.append((offset, 1 + k % 2, 1.0 + k, total[1 + k % 2]))
    assert sorted(map(tuple, running_totals.read_running_totals(spark, outputs).collect())) == expected


def test_totals_of_a_topic_with_partitions(spark, scratch_dir):
    from tripline.streaming import partitions

    schema = f"{MESSAGES}, partition_id int"
    batches = [[(*message(0, 5), 0), (*message(0, 7), 1)], [(*message(1, 2), 1), (*message(1, 3, vendor=2), 0), (2, None, "broken", 1)]]
    outputs, served = sl.Outputs(f"{scratch_dir}/out"), {}
    serve = lambda batch, _: served.update(map(tuple, batch.collect()))
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/topic")
        topic = spark.readStream.schema(schema).parquet(f"{scratch_dir}/topic")
        sl.await_all([partitions.start_partition_totals(topic, outputs, {"availableNow": True}, serve)])
    found = {tuple(r) for r in partitions.read_partition_totals(spark, outputs).collect()}
    assert found == {(0, 1, 1, 5.0, 0), (1, 1, 2, 9.0, 1), (0, 2, 1, 3.0, 1)}
    assert served == {1: 14.0, 2: 3.0}
    assert [tuple(r) for r in partitions.read_rejects(spark, outputs).collect()] == [(1, 2, "broken")]


def test_kafka_records_keep_their_partition(spark):
    from tripline.streaming.topic import kafka_messages

    # A record as the Kafka source gives it, made up for the test.
    records = spark.createDataFrame(
        [(b"{}", 3, 17, dt.datetime(2023, 2, 1))], "value binary, partition int, offset long, timestamp timestamp"
    )
    assert kafka_messages(records).drop("published_at").collect() == [(3, 17, "{}")]


def test_totals_are_set_in_redis_by_key(spark, scratch_dir):
    from tripline.sources.keyed import redis_writer

    # Stands in for the redis package: notes what would be sent to the server.
    Path(scratch_dir, "redis.py").write_text(
        "class Redis:\n"
        "    def __init__(self, **to): self.sent = []\n"
        "    def pipeline(self, **kind): return self\n"
        "    def set(self, key, value): self.sent.append(f'{key}={value}')\n"
        f"    def execute(self): open('{scratch_dir}/sent', 'a').write(''.join(x + chr(10) for x in self.sent))\n"
    )
    spark.sparkContext.addPyFile(f"{scratch_dir}/redis.py")
    redis_writer("nowhere")(spark.createDataFrame([(1, 2.5), (2, 4.0)], "VendorID long, total_fare double"), 0)
    assert sorted(Path(scratch_dir, "sent").read_text().split()) == ["realtime_fare:vendor:1=2.5", "realtime_fare:vendor:2=4.0"]

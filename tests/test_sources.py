"""Landing in ranges, and uploads whose columns drifted."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import assert_same_rows, tables
from tripline.schemas import TRIP_SCHEMA
from tripline.sources import ranges
from tripline.sources.tables import TripTables, conform_trips, read_trip_files


@pytest.mark.parametrize("size", [0, 1, 5000, 4096])
def test_a_file_lands_in_ranges(spark, scratch_dir, size):
    data = random.Random(1).randbytes(size)
    source = Path(scratch_dir, "big file")
    source.write_bytes(data)
    raw = Path(scratch_dir, "raw")
    raw.mkdir()
    (raw / "copy").write_bytes(b"older")
    for length in (512, 700):  # a second run changes nothing
        path = ranges.land_in_ranges(spark, source.as_uri(), str(raw), "copy", length)
        assert (raw / "copy").read_bytes() == data and [p.name for p in raw.iterdir()] == ["copy"]
    digests = sorted(tuple(r) for r in ranges.range_digests(spark, path, 512).collect())
    assert digests == [(k, len(data[k : k + 512]), hashlib.sha256(data[k : k + 512]).hexdigest()) for k in range(0, size, 512)]


def test_only_failed_ranges_are_fetched_again(spark, scratch_dir, monkeypatch):
    source, log = Path(scratch_dir, "source"), Path(scratch_dir, "log")
    source.write_bytes(bytes(range(250)) * 4)
    log.mkdir()
    make_reader, seen = ranges.make_reader, str(log)

    def unreliable(timeout_s):
        size_of, read = make_reader(timeout_s)

        def sometimes(url, start, end):
            tries = len(list(Path(seen).glob(f"{start}-*")))
            Path(seen, f"{start}-{tries}").touch()
            if start == 300 and tries == 0:
                raise OSError("the connection broke")
            yield from read(url, start, end)

        return size_of, sometimes

    monkeypatch.setattr(ranges, "make_reader", unreliable)
    path = ranges.land_in_ranges(spark, source.as_uri(), f"{scratch_dir}/raw", "copy", 100)
    assert Path(path).read_bytes() == source.read_bytes()
    assert sorted(p.name for p in log.iterdir()) == sorted([*(f"{k}-0" for k in range(0, 1000, 100)), "300-1"])


def test_a_source_that_fails_leaves_the_older_copy(spark, scratch_dir, monkeypatch):
    source, raw = Path(scratch_dir, "source"), Path(scratch_dir, "raw")
    source.write_bytes(b"x" * 900)
    raw.mkdir()
    (raw / "copy").write_bytes(b"older")
    make_reader = ranges.make_reader

    def growing(timeout_s):  # the source seems longer than what can be read
        size_of, read = make_reader(timeout_s)
        return lambda url: size_of(url) + 50, read

    monkeypatch.setattr(ranges, "make_reader", growing)
    with pytest.raises(ranges.IncompleteLanding, match="1 ranges"):
        ranges.land_in_ranges(spark, source.as_uri(), str(raw), "copy", 100)
    assert (raw / "copy").read_bytes() == b"older" and len(list(raw.iterdir())) == 1


def test_many_drifted_files_are_one_table(spark, scratch_dir, monkeypatch):
    trips = TripTables(spark, tables("sf0.001")).trips().where("passenger_count is null or not isnan(passenger_count)")
    part = F.pmod(F.xxhash64(*trips.columns), F.lit(4))
    drifted = [
        trips.where(part == 0).drop("airport_fee"),
        trips.where(part == 1).select(*reversed(trips.columns)).withColumnRenamed("airport_fee", "Airport_fee"),
        trips.where(part == 2).withColumns({"passenger_count": F.col("passenger_count").cast("long"), "VendorID": F.col("VendorID").cast("int")}),
        trips.where(part == 3).withColumn("night_fee", F.lit(0.75)),
    ]
    for k, rows in enumerate(drifted):
        rows.repartition(60).write.parquet(f"{scratch_dir}/uploads/{k}")
    files = sorted(map(str, Path(scratch_dir, "uploads").rglob("*.parquet")))
    assert len(files) == 240
    found = read_trip_files(spark, files[::-1])
    assert found.schema == TRIP_SCHEMA
    expected = trips.withColumn("airport_fee", F.when(part != 0, F.col("airport_fee")))
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("column, value", [("payment_type double", 1.5), ("payment_type double", float("nan")), ("fare_amount long", 2**53 + 1)])
def test_a_number_that_does_not_fit_fails(spark, column, value):
    with pytest.raises(PySparkException):
        conform_trips(spark.createDataFrame([(value,)], column)).collect()
    fine = conform_trips(spark.createDataFrame([(type(value)(3),), (None,)], column)).select(column.split()[0]).collect()
    assert [r[0] for r in fine] == [3, None]

"""The command line runs the refresh and a report end to end."""

import json
import os
import subprocess
import sys
from pathlib import Path

from conftest import tables

ROOT = Path(__file__).resolve().parents[1]


def run(args, scratch, code=0):
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    out = subprocess.run(
        [sys.executable, "-m", "tripline", "--master", "local[2]", *args],
        capture_output=True, text=True, env=env, cwd=scratch, timeout=600,
    )
    assert out.returncode == code, out.stderr[-2000:]
    return out.stdout


def test_report_command_writes_parquet(scratch_dir):
    run(["report", "payment_code_counts", "--tables", tables("sf0.001"), "--out", f"{scratch_dir}/r"], scratch_dir)
    assert any(p.suffix == ".parquet" for p in (Path(scratch_dir) / "r").iterdir())


def test_speed_layer_command_once(scratch_dir):
    from brute import vendor_totals
    import duckdb

    topic = f"{tables('sf0.001')}/trip_messages.parquet"
    stdout = run(["speed-layer", "--topic", topic, "--out", f"{scratch_dir}/speed", "--once"], scratch_dir)
    totals = {int(k): v for k, v in json.loads(stdout.strip().splitlines()[-1]).items()}
    rows = duckdb.connect().execute(f"SELECT msg_offset, payload FROM read_parquet('{topic}')").fetchall()
    expected = {v: t for v, (n, t) in vendor_totals(rows).items()}
    assert totals.keys() == expected.keys()
    assert all(abs(totals[v] - expected[v]) < 1e-6 for v in totals)


def test_land_command(scratch_dir, spark):
    # A file and a manifest made up for the test; one listed file does not exist.
    src = Path(scratch_dir, "src")
    src.mkdir()
    (src / "t.parquet").write_bytes(b"bytes")
    manifest = f"{scratch_dir}/manifest"
    spark.createDataFrame(
        [("t.parquet", (src / "t.parquet").as_uri(), "trips", "2023-01"), ("u.parquet", (src / "u.parquet").as_uri(), "trips", "2023-02")],
        "file_name string, url string, dataset string, period string",
    ).write.parquet(manifest)
    stdout = run(["land", "--manifest", manifest, "--raw", f"{scratch_dir}/raw", "--receipts", f"{scratch_dir}/receipts"], scratch_dir, code=1)
    assert json.loads(stdout.strip().splitlines()[-1]) == {"landed": 1, "failed": 1}
    assert (Path(scratch_dir) / "raw" / "t.parquet").read_bytes() == b"bytes"


def test_backfill_command(scratch_dir, spark):
    t = tables("sf0.001")
    zones = f"{scratch_dir}/zones"
    spark.read.parquet(f"{t}/zone_lookup.parquet").coalesce(1).write.csv(zones, header=True, escape='"')
    urls = [Path(t, "trip_records.parquet").as_uri(), spark.read.text(zones).inputFiles()[0]]
    rows = [("trips_2023-01.parquet", urls[0], "trips", "2023-01"), ("zone_lookup.csv", urls[1], "zones", None)]
    manifest = f"{scratch_dir}/manifest"
    spark.createDataFrame(rows, "file_name string, url string, dataset string, period string").write.parquet(manifest)
    stdout = run(["backfill", "--manifest", manifest, "--out", f"{scratch_dir}/lake"], scratch_dir)
    silver = spark.read.parquet(f"{scratch_dir}/lake/2023-01/silver").count()
    assert json.loads(stdout.strip().splitlines()[-1]) == {"2023-01": silver} and silver > 0

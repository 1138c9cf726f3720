"""Python that runs on executors is shipped with the job: workers need not import the package."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from conftest import tables

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import sys, pathlib, datetime as dt
    sys.path.insert(0, {root!r})
    from tripline.session import build_session
    spark = build_session("local[2]", **{{"spark.checkpoint.dir": {scratch!r} + "/ck"}})
    from tripline.sources.landing import land_files
    from tripline.streaming import speed_layer as sl, topic_metrics, running_totals
    from tripline.streaming.topic import message_stream
    src = pathlib.Path({scratch!r}, "a.bin"); src.write_bytes(b"x" * 10)
    manifest = spark.createDataFrame([("a.bin", src.as_uri(), "trips", None)], "file_name string, url string, dataset string, period string")
    assert [r.status for r in land_files(manifest, {scratch!r} + "/raw").collect()] == ["landed"]
    topic = {topic!r}
    out = sl.Outputs({scratch!r} + "/out")
    now = {{"availableNow": True}}
    sl.await_all([topic_metrics.start_dedup_vendor_totals(message_stream(spark, topic), out, now)])
    sl.await_all([running_totals.start_running_totals(message_stream(spark, topic), out, now)])
    assert running_totals.read_running_totals(spark, out).count() > 0
    print("shipped ok")
    """
)


def test_workers_run_without_the_package_on_their_path(scratch_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(root=str(ROOT), scratch=scratch_dir, topic=f"{tables('sf0.001')}/trip_messages.parquet")
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, env=env, cwd=scratch_dir, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    assert "shipped ok" in out.stdout

"""Command line: run the jobs with ``python -m tripline`` or ``spark-submit``.

    python -m tripline refresh --trips T --zones Z --out OUT
    python -m tripline land --manifest M --raw RAW --receipts R
    python -m tripline backfill --manifest M --out LAKE
    python -m tripline publish --silver S --topic TOPIC [--n 1000 --seed 42 --wait 900]
    python -m tripline speed-layer --topic TOPIC --out OUT [--once | --every "10 seconds"]
    python -m tripline report NAME --tables DIR [--out PATH]

The session comes from ``spark-submit`` (or a local one); ``spark.checkpoint.dir``
should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from tripline.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripline", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="build silver, then the gold summaries")
    r.add_argument("--trips", required=True, help="trip table, or several upload files separated by commas")
    r.add_argument("--zones", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--summaries", default="hourly,borough,payment")

    land = sub.add_parser("land", help="copy the manifest's files into the raw area")
    land.add_argument("--manifest", required=True, help="Parquet table: file_name, url, dataset, period")
    land.add_argument("--raw", required=True)
    land.add_argument("--receipts", required=True)
    land.add_argument("--timeout", type=float, default=60.0)

    fill = sub.add_parser("backfill", help="land the manifest's files, then refresh silver and gold month by month")
    fill.add_argument("--manifest", required=True, help="Parquet table: file_name, url, dataset, period")
    fill.add_argument("--out", required=True, help="gets the landed files and a folder per month")

    pub = sub.add_parser("publish", help="publish a sample of silver as JSON messages")
    pub.add_argument("--silver", required=True)
    pub.add_argument("--topic", required=True, help="folder of messages, or a topic's name with --kafka")
    pub.add_argument("--kafka", default=None, help="bootstrap servers to publish to")
    pub.add_argument("--partitions", type=int, default=None, help="partitions of a topic that is a folder")
    pub.add_argument("--n", type=int, default=1000)
    pub.add_argument("--seed", type=int, default=42)
    pub.add_argument("--wait", type=float, default=900.0)

    sp = sub.add_parser("speed-layer", help="running fare totals per vendor from the topic")
    sp.add_argument("--topic", required=True, help="folder of messages, or a topic's name with --kafka")
    sp.add_argument("--kafka", default=None, help="bootstrap servers to read from")
    sp.add_argument("--redis", default=None, metavar="HOST[:PORT]", help="also set the totals in this Redis")
    sp.add_argument("--out", required=True)
    sp.add_argument("--parts", type=int, default=4, help="parts that the totals are kept in; may change at a restart")
    mode = sp.add_mutually_exclusive_group()
    mode.add_argument("--once", action="store_true", help="process what is there, then stop")
    mode.add_argument("--every", default="10 seconds", help="micro-batch interval")

    rep = sub.add_parser("report", help="run one report over a folder of input tables")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", default=None, help="write the result as Parquet instead of printing it")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parses the command line, runs one job and returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "refresh":
        from tripline.plans import batch

        trips = args.trips.split(",") if "," in args.trips else args.trips
        report = batch.refresh(spark, trips, args.zones, args.out, args.summaries.split(","))
        print(json.dumps(dict(report)))
    elif args.command == "land":
        from tripline.sources.landing import FAILED, land
        from tripline.sources.tables import read_manifest

        receipts = land(spark, read_manifest(spark, args.manifest), args.raw, args.receipts, args.timeout)
        counts = {r.status: r["count"] for r in receipts.groupBy("status").count().collect()}
        print(json.dumps(counts))
        return 1 if counts.get(FAILED) else 0
    elif args.command == "backfill":
        from tripline.plans.backfill import backfill
        from tripline.sources.tables import read_manifest

        months = backfill(spark, read_manifest(spark, args.manifest), args.out).collect()
        print(json.dumps({r["period"]: r["silver_rows"] for r in months}))
    elif args.command == "publish":
        from tripline.plans import publish

        sent = publish.publish_sample(spark, args.silver, args.topic, args.n, args.seed, args.wait, kafka_servers=args.kafka, partitions=args.partitions)
        print(json.dumps({"messages_sent": sent}))
        return 0 if sent else 1
    elif args.command == "speed-layer":
        from tripline.sources.keyed import redis_writer
        from tripline.streaming import partitions
        from tripline.streaming.speed_layer import Outputs, await_all
        from tripline.streaming.topic import kafka_message_stream, partitioned_message_stream

        outputs = Outputs(args.out)
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        messages = kafka_message_stream(spark, args.kafka, args.topic) if args.kafka else partitioned_message_stream(spark, args.topic)
        serve = None
        if args.redis:
            host, _, port = args.redis.partition(":")
            serve = redis_writer(host, int(port or 6379))
        await_all([partitions.start_partition_totals(messages, outputs, trigger, serve, args.parts)])
        rows = partitions.vendor_totals(spark, outputs).orderBy("VendorID").collect()
        print(json.dumps({str(r.VendorID): r.total_fare for r in rows}))
    elif args.command == "report":
        from tripline.plans import reports, speed

        job = getattr(reports, args.name, None) or getattr(speed, args.name, None)
        if job is None or not callable(job):
            print(f"unknown report {args.name!r}", file=sys.stderr)
            return 2
        result = job(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

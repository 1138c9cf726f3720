"""Operators over the trip topic: message status, vendor totals, topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import messages as mx
from tripline.operators.ordered import preceding_max, running_sum, seconds_between
from tripline.session import checkpoint_root

_PARSED = "_parsed"


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds status, vendor_id and fare to each message.

    The payload is parsed once into a column (``_parsed``) that later
    expressions read; the rules run as successive projections so that each
    intermediate value is computed once. ``keep`` lists input columns to carry
    along (default: all).
    """
    mx.allow_repeated_keys(messages.sparkSession)
    keep = messages.columns if keep is None else keep
    parsed = messages.select(*keep, mx.parse_payload("payload").alias(_PARSED))
    staged = parsed.withColumns(mx.field_stage(F.col(_PARSED)))
    for stage in (mx.type_stage, mx.value_stage, mx.status_stage, mx.result_stage):
        staged = staged.withColumns(stage())
    # The result passes through a one-row generator. A later filter on status
    # cannot be pushed below a generator's output, so the optimizer does not
    # copy the parse and the rules into the filter condition, where they would
    # be evaluated again for every use.
    out = ["status", "vendor_id", "fare", _PARSED]
    return staged.select(*keep, F.inline(F.array(F.struct(*out))))


def message_status(messages: DataFrame) -> DataFrame:
    """msg_offset, status, vendor_id, fare for every message."""
    return classify_messages(messages, ["msg_offset", "payload"]).select(
        "msg_offset", "status", "vendor_id", "fare"
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Messages whose status is accepted."""
    return classified.where(F.col("status") == mx.ACCEPTED)


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages with their raw payload text."""
    return classified.where(F.col("status") == mx.REJECTED).select("msg_offset", "payload")


def vendor_fare_totals(classified: DataFrame) -> DataFrame:
    """Accepted messages and fare sum per vendor."""
    return (
        accepted(classified)
        .groupBy(F.col("vendor_id").alias("VendorID"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("fare").alias("total_fare"))
    )


def status_counts(classified: DataFrame) -> DataFrame:
    """Messages per status."""
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def zone_fare_totals(classified: DataFrame) -> DataFrame:
    """Accepted fares per pickup zone id read from the payload (null as its own row)."""
    zone = mx.whole_number_field(F.col(_PARSED), "PULocationID")
    return (
        accepted(classified)
        .groupBy(zone.alias("pickup_zone_id"))
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("fare").alias("total_fare"))
    )


def vendor_running_totals(classified: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per accepted message, its vendor's fare total right after it, by offset.

    The accepted (offset, vendor, fare) rows are checkpointed to the session's
    checkpoint folder first: the blocked running sum reads its input twice,
    and the narrow checkpoint is far cheaper to read again than parsing every
    payload a second time.
    """
    checkpoint_root(classified.sparkSession)
    acc = (
        accepted(classified)
        .select("msg_offset", F.col("vendor_id").alias("VendorID"), "fare")
        .checkpoint(eager=True)
    )
    kwargs = {} if block_size is None else {"block_size": block_size}
    return running_sum(acc, "msg_offset", "fare", "running_total", ["VendorID"], **kwargs).select(
        "msg_offset", "VendorID", "fare", "running_total"
    )


def vendor_total_keys(totals: DataFrame) -> DataFrame:
    """Store key and two-decimal display text per vendor total."""
    return totals.select(
        mx.vendor_key("VendorID").alias("key_name"),
        "total_fare",
        mx.two_decimals("total_fare").alias("total_display"),
    )


def late_messages(messages: DataFrame, block_size: int | None = None) -> DataFrame:
    """Messages published earlier than some message ahead of them, with how late."""
    kwargs = {} if block_size is None else {"block_size": block_size}
    with_prev = preceding_max(
        messages.select("msg_offset", "published_at"), "msg_offset", "published_at", "_ahead", **kwargs
    )
    return with_prev.where(F.col("_ahead") > F.col("published_at")).select(
        "msg_offset",
        "published_at",
        seconds_between(F.col("_ahead"), F.col("published_at")).alias("lateness_seconds"),
    )


def resent_messages(messages: DataFrame) -> DataFrame:
    """Payload texts published under two or more offsets.

    Payloads are grouped by a 256-bit digest, so the topic is read once, the
    texts are not shuffled, and copies are combined in each task first.
    """
    return (
        messages.groupBy(F.unhex(F.sha2("payload", 256)).alias("_digest"))
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") >= 2)
        .select("first_offset", "last_offset", "copies")
    )


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Messages per (top-level field, JSON type); one row with nulls counts non-objects.

    A field given twice in one payload counts once, with its last value. A
    payload that is not an object gives one entry without a field, so the topic
    is read and parsed once.
    """
    mx.allow_repeated_keys(messages.sparkSession)
    parsed = messages.select(mx.parse_payload("payload").alias(_PARSED))
    no_object = F.expr("array(named_struct('key', cast(null as string), 'value', cast(null as variant)))")
    entries = F.when(F.col(_PARSED).isNull(), no_object).otherwise(mx.last_entries(F.col(_PARSED)))
    return (
        parsed.select(F.inline(entries))
        .select(F.col("key").alias("field"), mx.json_type(F.col("value")).alias("json_type"))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"))
    )

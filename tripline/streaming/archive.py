"""An archive of the trip topic for batch jobs: one typed trip row per message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.functions import messages as mx
from tripline.schemas import SILVER_COLUMNS, silver_schema
from tripline.sources.keyed import read_if_present
from tripline.streaming.speed_layer import Outputs, apply_trigger

# Published trips carry no service zones; the other silver columns are theirs.
FIELDS = [f for f in silver_schema().fields if f.name in SILVER_COLUMNS and not f.name.endswith("service_zone")]
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?$"


def _typed(value: Column, kind: Column, type_name: str) -> Column:
    """A payload value as a column of the given type; null if it is of another kind."""
    if type_name == "double":
        return mx.numeric_value(value, kind)
    if type_name == "bigint":
        return mx.whole_number(value, kind)
    text = F.when(kind == "string", F.try_variant_get(value, "$", "string"))
    if type_name == "timestamp_ntz":
        return F.when(text.rlike(ISO_TIMESTAMP), text).try_cast("timestamp_ntz")
    return text


def typed_field(parsed: Column, name: str) -> Column:
    """One field of a parsed payload, as the archive types it."""
    value = mx.field(parsed, name)
    return _typed(value, mx.json_type(value), silver_schema()[name].dataType.simpleString())


def typed_messages(messages: DataFrame) -> DataFrame:
    """Every message with its payload's fields as typed columns, and ``is_object``.

    A field that is absent, null or of another kind is null. Of a field given
    twice, the last value counts.
    """
    mx.allow_repeated_keys(messages.sparkSession)
    parsed = messages.select("msg_offset", "published_at", "payload", mx.parse_payload("payload").alias("_parsed"))
    values = parsed.withColumns({f"_{f.name}": mx.field(F.col("_parsed"), f.name) for f in FIELDS})
    kinds = values.withColumns({f"_{f.name}_kind": mx.json_type(F.col(f"_{f.name}")) for f in FIELDS})
    typed = [_typed(F.col(f"_{f.name}"), F.col(f"_{f.name}_kind"), f.dataType.simpleString()).alias(f.name) for f in FIELDS]
    return kinds.select("msg_offset", "published_at", *typed, "payload", F.col("_parsed").isNotNull().alias("is_object"))


def start_archive(messages: DataFrame, outputs: Outputs, trigger=None) -> StreamingQuery:
    """Appends a topic's messages to the archive, each once, also after a restart.

    The table is split by ``is_object``: payloads that are no JSON objects lie
    apart, with their raw text.
    """
    writer = (
        typed_messages(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("is_object")
        .option("path", outputs.table("archive"))
        .option("checkpointLocation", outputs.checkpoint("archive"))
    )
    return apply_trigger(writer, trigger).start()


def read_archive(spark, outputs: Outputs, rejects: bool = False) -> DataFrame:
    """The archived trips, or the messages that are no JSON objects."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FIELDS)
    schema = f"msg_offset bigint, published_at timestamp_ntz, {columns}, payload string, is_object boolean"
    rows = read_if_present(spark, outputs.table("archive"), schema)
    rows = spark.createDataFrame([], schema) if rows is None else rows
    if rejects:
        return rows.where(~F.col("is_object")).select("msg_offset", "published_at", "payload")
    return rows.where("is_object").drop("is_object")

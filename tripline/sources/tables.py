"""Readers of the input tables, each with its declared schema.

Paths may be local folders or any Hadoop URI (``s3a://``, ``hdfs://``). A
table is addressed as ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.trips import null_if_missing_token
from tripline.schemas import (
    MANIFEST_SCHEMA,
    MESSAGE_SCHEMA,
    TRIP_SCHEMA,
    UPLOAD_LOG_SCHEMA,
    ZONE_SCHEMA,
)
from tripline.sources.landing import make_filesystem


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records with the declared trip schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path)


#: Bytes of whole numbers, and of those that a floating-point type holds exactly.
WHOLE = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
HOLDS = {**WHOLE, "float": 2, "double": 4}


def _exactly(name: str, given: str, wanted: str) -> Column:
    """A column in another type; a number that the type can't hold exactly raises an error."""
    column = F.col(f"`{name}`")
    value = column.cast(wanted)
    fits = given == wanted or (given, wanted) == ("float", "double") or WHOLE.get(given, 9) <= HOLDS.get(wanted, 0)
    if fits or not {given, wanted} <= {*HOLDS}:
        return value
    error = F.raise_error(F.concat(F.lit(f"{name} can't hold "), column.cast("string"))).cast(wanted)
    return F.when(column.isNull() | value.cast(given).eqNullSafe(column), value).otherwise(error)


def conform_trips(df: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Brings an upload with other columns or types to the declared trip schema.

    Columns are found by name, whatever its case. Timestamps given as text are parsed
    as wall-clock values (text that is not a timestamp raises under ANSI mode, so a bad
    upload fails loudly); zoned timestamps keep their wall-clock reading in the session
    time zone. A number that the declared type can't hold exactly raises an error too.
    Missing columns become nulls; columns beyond ``schema`` are dropped.
    """
    present = {name.lower(): (name, kind) for name, kind in df.dtypes}
    cols = []
    for f in schema.fields:
        name, kind = present.get(f.name.lower(), (None, None))
        if name is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.dataType.typeName() == "timestamp_ntz" and kind == "string":
            cols.append(F.to_timestamp_ntz(F.col(name)).alias(f.name))
        else:
            cols.append(_exactly(name, kind, f.dataType.simpleString()).alias(f.name))
    return df.select(*cols)


def read_trip_upload(spark: SparkSession, path: str) -> DataFrame:
    """Raw trips from a Parquet upload whatever its column types, conformed."""
    return conform_trips(spark.read.parquet(path))


def make_footer_reader():
    """The function that reads Parquet schemas in a task, shipped to executors by value.

    A file in a store that only Spark can open has no schema here.
    """
    filesystem = make_filesystem()

    def schema_of(path):
        import json

        from pyarrow import fs as pafs
        from pyarrow import parquet
        from pyspark.sql.pandas.types import from_arrow_schema

        store, path = filesystem(path)
        if store.get_file_info(path).type == pafs.FileType.Directory:
            inside = store.get_file_info(pafs.FileSelector(path, recursive=True))
            path = min(f.path for f in inside if f.path.endswith(".parquet"))
        with store.open_input_file(path) as file:
            schema = from_arrow_schema(parquet.read_schema(file), prefer_timestamp_ntz=True)
        fields = sorted(schema.jsonValue()["fields"], key=lambda field: field["name"])
        return json.dumps({"type": "struct", "fields": [{**field, "metadata": {}} for field in fields]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                try:
                    found.append(schema_of(path))
                except Exception:  # Spark reads this one, and raises what is really wrong
                    found.append(None)
            yield batch.assign(schema=found)

    return read


def read_trip_files(spark: SparkSession, files: list[str], schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Raw trips from many uploads whose columns and types drifted over time.

    A Parquet reader given one schema cannot read, say, an integer passenger_count next to a
    double one. So tasks read the files' own schemas, each group of files with equal ones is
    read natively and conformed to ``schema`` (see :func:`conform_trips`), and the groups are
    unioned. The order of files and columns makes no difference.
    """
    tasks = min(len(files), 8 * spark.sparkContext.defaultParallelism)
    paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    groups: dict[str, list[str]] = {}
    for path, found in paths.mapInPandas(make_footer_reader(), "path string, schema string").collect():
        groups.setdefault(found or spark.read.parquet(path).schema.json(), []).append(path)
    parts = [
        conform_trips(spark.read.schema(StructType.fromJson(json.loads(own))).parquet(*sorted(group)), schema)
        for own, group in sorted(groups.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone dimension from Parquet or from a CSV file with a header.

    CSV columns are found by the names in the header, in any order. Their fields
    are read as text, so that the missing-value tokens can be nulled before
    LocationID is cast; spaces and case are kept exactly.
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue=None,
            emptyValue="",
            escape='"',
            mode="FAILFAST",
        )
        return raw.select(
            null_if_missing_token("LocationID").cast("long").alias("LocationID"),
            "Borough",
            "Zone",
            "service_zone",
        )
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The trip topic as a table: msg_offset, published_at, payload."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Landing manifest: file_name, url, dataset, period."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


class TripTables:
    """The input tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path("trip_records"))

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, self.path("zone_lookup"))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("trip_messages"))

    def uploads(self) -> DataFrame:
        return self.spark.read.schema(UPLOAD_LOG_SCHEMA).parquet(self.path("vendor_uploads"))

    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.path("landing_manifest"))


def stream_source_path(path: str) -> str:
    """Path for a file stream over a table given as ``.../name.parquet``.

    A file stream needs a folder or a glob. A glob that only the name itself
    matches takes a single file as well as a folder of part files, and leaves
    out neighbours whose names begin alike.
    """
    p = path.rstrip("/")
    return p if any(ch in p for ch in "*?[{") else f"{p[:-1]}[{p[-1]}]"



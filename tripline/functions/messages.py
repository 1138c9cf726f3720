"""Column expressions for the JSON trip messages.

Payloads are parsed once into ``map<string, variant>``: the variant keeps each
value's JSON type (a quoted "2.5" stays a string, a bare 2.5 a number), accepts
the bare tokens NaN, Infinity and -Infinity as numbers, and tells an absent
field from a JSON null. Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripline.functions.trips import col, nan_to_null

ACCEPTED = "accepted"
IGNORED = "ignored"
REJECTED = "rejected"

# Store key of a vendor's running fare total, followed by the vendor id.
VENDOR_KEY_PREFIX = "realtime_fare:vendor:"

# Strict JSON: no single-quoted strings, no leading zeros.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false"}
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Short and signed forms of infinity that the parser takes, though JSON writers never give them.
_ODD_INFINITY = r"[-+]INF|[+]Infinity"
_PLAIN_DECIMAL = r"^[ \t\n\r]*[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?[ \t\n\r]*$"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Lets objects inside a payload repeat a key, as JSON decoders do; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(payload: Column | str = "payload") -> Column:
    """JSON object as ``map<string, variant>``; null when the text is not exactly one.

    The parser stops after the first value and ignores what follows. So the
    payload is parsed as the first of two elements, and the second one must be
    found right behind it.
    """
    p = col(payload)
    pair = F.from_json(F.concat(F.lit("["), p, F.lit(',{"_end":0}]')), "array<map<string,variant>>", _JSON_OPTIONS)
    whole = F.filter(F.array(pair), lambda x: (F.size(x) == 2) & F.map_contains_key(F.get(x, F.lit(1)), F.lit("_end")))
    odd = p.rlike(_ODD_INFINITY) & F.regexp_replace(p, _JSON_STRING, "").rlike(_ODD_INFINITY)
    return F.when(~odd, F.get(F.get(whole, F.lit(0)), F.lit(0)))


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: number, string, boolean, null, object, array."""
    t = F.schema_of_variant(value)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def field(parsed: Column, name: str) -> Column:
    """Variant value of a top-level field; null when absent.

    A field given twice takes its last value, as common JSON decoders do.
    """
    matches = F.filter(F.map_entries(parsed), lambda e: e["key"] == F.lit(name))
    return F.try_element_at(matches, F.lit(-1))["value"]


def last_entries(parsed: Column) -> Column:
    """The object's (key, value) entries with each key once, keeping its last value.

    Payloads almost never repeat a key, so the pairwise pass over the entries
    runs only when a linear distinct count of the keys finds a repeat.
    """
    entries = F.map_entries(parsed)
    keys = F.map_keys(parsed)
    has_repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_repeats, _without_earlier_repeats(entries)).otherwise(entries)


def _without_earlier_repeats(entries: Column) -> Column:
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))),
            lambda later: later["key"] == e["key"],
        )
        | (i == F.size(entries) - 1),
    )


def _decimal_text(value: Column) -> Column:
    """Text of a variant if it is a plain decimal number; null otherwise."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.rlike(_PLAIN_DECIMAL), F.trim(F.translate(text, "\t\n\r", "   ")))


def numeric_value(value: Column, value_type: Column) -> Column:
    """A JSON number, or text holding a plain decimal number, as a double; null otherwise.

    ``value_type`` is :func:`json_type` of the value, computed once upstream.
    """
    return F.when(value_type == "number", F.try_variant_get(value, "$", "double")).when(
        value_type == "string", _decimal_text(value).try_cast("double")
    )


def whole_number(value: Column, value_type: Column) -> Column:
    """A whole number (1.0 is 1), or text holding one, as an exact long; null otherwise.

    A number written with an exponent is a double and has that double's value.
    """
    text = F.when(value_type.isin("number", "string"), _decimal_text(value))
    x = numeric_value(value, value_type)
    exact = F.when(text.rlike("[eE]"), x.try_cast("long")).otherwise(text.try_cast("decimal(38,15)").try_cast("long"))
    return F.when(F.floor(x) == x, exact)


def whole_number_field(parsed: Column, name: str) -> Column:
    """A top-level field read as a whole number; absent, null or not whole gives null."""
    v = field(parsed, name)
    return whole_number(v, json_type(v))


# Message classification runs as successive projections (see
# ``tripline.operators.messages.classify_messages``): each stage reads the
# columns of the previous one, so every sub-expression is computed once and the
# generated code stays small.


def field_stage(m: Column) -> dict[str, Column]:
    """Stage 1: raw variant values and presence of the two fields."""
    return {
        "_vendor": field(m, "VendorID"),
        "_fare": field(m, "fare_amount"),
        "_has_vendor": F.coalesce(F.map_contains_key(m, F.lit("VendorID")), F.lit(False)),
        "_has_fare": F.coalesce(F.map_contains_key(m, F.lit("fare_amount")), F.lit(False)),
        "_is_object": m.isNotNull(),
    }


def type_stage() -> dict[str, Column]:
    """Stage 2: JSON types of the two fields."""
    return {"_vendor_type": json_type(F.col("_vendor")), "_fare_type": json_type(F.col("_fare"))}


def value_stage() -> dict[str, Column]:
    """Stage 3: numeric values of the two fields."""
    return {
        "_vendor_id": whole_number(F.col("_vendor"), F.col("_vendor_type")),
        "_fare_num": numeric_value(F.col("_fare"), F.col("_fare_type")),
    }


def status_stage() -> dict[str, Column]:
    """Stage 4: the status.

    rejected: not a JSON object; or fare_amount present but null, boolean,
    non-numeric or infinite; or VendorID present, non-null and not a whole
    number. ignored: otherwise, when the vendor is absent, null or 0, or the
    fare (0 when absent) is not above 0, NaN included. accepted: the rest.
    """
    fare = F.col("_fare_num")
    vendor_id = F.col("_vendor_id")
    fare_bad = F.col("_has_fare") & (
        fare.isNull() | (~F.isnan(fare) & (F.abs(fare) == F.lit(float("inf"))))
    )
    vendor_null = ~F.col("_has_vendor") | (F.col("_vendor_type") == "null")
    vendor_bad = ~vendor_null & vendor_id.isNull()
    effective_fare = F.when(F.col("_has_fare"), fare).otherwise(F.lit(0.0))
    ignored = vendor_null | (vendor_id == 0) | ~F.coalesce(
        (effective_fare > 0) & ~F.isnan(effective_fare), F.lit(False)
    )
    status = (
        F.when(~F.col("_is_object"), REJECTED)
        .when(fare_bad | vendor_bad, REJECTED)
        .when(ignored, IGNORED)
        .otherwise(ACCEPTED)
    )
    return {"status": status}


def result_stage() -> dict[str, Column]:
    """Stage 5: vendor id and fare, filled for accepted messages only."""
    ok = F.col("status") == ACCEPTED
    return {"vendor_id": F.when(ok, F.col("_vendor_id")), "fare": F.when(ok, F.col("_fare_num"))}


def vendor_key(vendor_id: Column | str = "VendorID") -> Column:
    """Store key of a vendor, e.g. realtime_fare:vendor:2."""
    return F.concat(F.lit(VENDOR_KEY_PREFIX), col(vendor_id).cast("string"))


def two_decimals(amount: Column | str) -> Column:
    """Text with exactly two decimals, rounded half away from zero, no grouping."""
    return F.round(col(amount), 2).cast("decimal(38,2)").cast("string")


def iso_timestamp(ts: Column | str) -> Column:
    """ISO-8601 text of a wall-clock timestamp: 2023-01-05T08:03:11, and six
    fraction digits only when the fraction is nonzero."""
    s = F.replace(col(ts).cast("string"), F.lit(" "), F.lit("T"))
    whole = F.substring_index(s, ".", 1)
    frac = F.substring_index(s, ".", -1)
    return F.when(s.contains("."), F.concat(whole, F.lit("."), F.rpad(frac, 6, "0"))).otherwise(s)


def encode_row_json(df_columns: list[tuple[str, str]]) -> Column:
    """One flat JSON object per row with every column by name.

    Nulls and NaN are written as null, never omitted; timestamps as ISO text.
    ``df_columns`` is ``DataFrame.dtypes``.
    """
    parts = []
    for name, dtype in df_columns:
        c = F.col(f"`{name}`")
        if dtype.startswith("timestamp"):
            c = iso_timestamp(c)
        elif dtype in ("double", "float"):
            c = nan_to_null(c)
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})

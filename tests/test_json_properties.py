"""Property test: every row encodes to a JSON object that decodes back to its values."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripline.plans.publish import encode_messages

doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64))
stamps = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)),
    st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2023, 2, 1)).map(lambda t: t.replace(microsecond=0)),
)
texts = st.one_of(st.none(), st.text(max_size=20))
longs = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))


def expected(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def canonical(message):
    return json.dumps(message, sort_keys=True)


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(longs, stamps, doubles, texts), min_size=20, max_size=80))
def test_encoded_rows_decode_to_their_values(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, at timestamp_ntz, amount double, note string")
    got = [json.loads(r.value) for r in encode_messages(df).collect()]
    assert len(got) == len(rows)
    want = [{"id": a, "at": expected(b), "amount": expected(c), "note": d} for a, b, c, d in rows]
    assert sorted(map(canonical, got)) == sorted(map(canonical, want))

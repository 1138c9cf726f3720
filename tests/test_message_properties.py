"""Property test: message classification agrees with plain-Python rules on random payloads."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import classify
from tripline.operators import messages as ops
from tripline.schemas import MESSAGE_SCHEMA

ABSENT = object()

values = st.one_of(
    st.just(ABSENT),
    st.none(),
    st.booleans(),
    st.integers(min_value=-3, max_value=9),
    st.integers(min_value=-(10**20), max_value=10**20),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.sampled_from([0.0, 1.0, 2.0, 1.5, -0.0, 13.6, 1e400]),
    st.sampled_from(["1", "2", "0", "1.0", "2.5", " 7.25 ", "abc", "", "NaN", "Infinity", "-inf", "1e3", "n/a", "true"]),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["v", "w"]), st.integers(0, 3), max_size=2),
)


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "object", "array", "text", "truncated"]))
    if kind == "array":
        return json.dumps([draw(st.integers(0, 5))])
    if kind == "text":
        return draw(st.sampled_from(["oops", "", "   ", "null", "42", '"x"']))
    doc = {}
    for key in ("VendorID", "fare_amount"):
        v = draw(values)
        if v is not ABSENT:
            doc[key] = v
    if draw(st.booleans()):
        doc["PULocationID"] = draw(st.integers(1, 265))
    text = json.dumps(doc)
    if kind == "truncated" and len(text) > 2:
        return text[: draw(st.integers(1, len(text) - 1))]
    if draw(st.integers(0, 9)) == 0 and "VendorID" in doc:
        # A repeated key: the later value must win.
        text = text[:-1] + ', "VendorID": ' + json.dumps(draw(values.filter(lambda x: x is not ABSENT))) + "}"
    return text


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(payloads(), min_size=50, max_size=120))
def test_classification_matches_plain_python(spark, batch):
    t0 = dt.datetime(2023, 2, 1)
    rows = [(i, t0, p) for i, p in enumerate(batch)]
    got = {r.msg_offset: (r.status, r.vendor_id, r.fare) for r in ops.message_status(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for i, p in enumerate(batch):
        assert got[i] == classify(p), p

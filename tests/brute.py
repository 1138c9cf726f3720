"""Plain-Python statements of the message rules, used as a brute-force check."""

import json
import math
import re
from decimal import Decimal

PLAIN_DECIMAL = re.compile(r"[ \t\n\r]*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?[ \t\n\r]*")


def _number(value):
    """A number, exactly, or None; text counts if it is a plain decimal number."""
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, Decimal)):
        return Decimal(value)
    if isinstance(value, float):  # only NaN and the infinities, see classify
        return value
    if isinstance(value, str) and PLAIN_DECIMAL.fullmatch(value):
        return _real(value.strip())
    return None


def _real(text):
    """A JSON number with a fraction or exponent; one with an exponent is a double."""
    return Decimal(float(text)) if "e" in text.lower() and math.isfinite(float(text)) else Decimal(text)


def classify(payload):
    """(status, vendor_id, fare) of one payload text."""
    try:
        doc = json.loads(payload, parse_float=_real)
    except (ValueError, TypeError):
        return ("rejected", None, None)
    if not isinstance(doc, dict):
        return ("rejected", None, None)
    fare = 0.0
    if "fare_amount" in doc:
        fare = _number(doc["fare_amount"])
        if fare is None or math.isinf(fare):
            return ("rejected", None, None)
        fare = float(fare)
    vendor = None
    if "VendorID" in doc and doc["VendorID"] is not None:
        vendor = _number(doc["VendorID"])
        if vendor is None or not math.isfinite(vendor) or vendor != int(vendor) or not -(2**63) <= vendor < 2**63:
            return ("rejected", None, None)
        vendor = int(vendor)
    if vendor is None or vendor == 0 or not (fare > 0):
        return ("ignored", None, None)
    return ("accepted", vendor, fare)


def vendor_totals(rows):
    """{vendor: (messages, total)} over accepted (offset, payload) rows in offset order."""
    out = {}
    for _, payload in sorted(rows):
        status, vendor, fare = classify(payload)
        if status == "accepted":
            n, t = out.get(vendor, (0, 0.0))
            out[vendor] = (n + 1, t + fare)
    return out

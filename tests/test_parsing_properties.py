"""The Spark parser against a plain-Python statement of the same rules on generated lines."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotline.operators.parsing import parse_listing_text

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$", re.ASCII)
FLOAT_RE = re.compile(r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$", re.ASCII)


def py_int(text):
    if text is None or not INT_RE.match(text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def py_float(text):
    if text is None or not FLOAT_RE.match(text):
        return None
    return float(text)


def rules_parse(line: str):
    fields = line.split(",")
    if len(fields) < 12:
        return "too_few_fields", None
    price, year, mileage = py_int(fields[2]), py_int(fields[3]), py_float(fields[5])
    volume_null = fields[7] in ("", "nan")
    volume = None if volume_null else py_float(fields[7])
    for bad, reason in ((price is None, "bad_price"), (year is None, "bad_year"), (mileage is None, "bad_mileage")):
        if bad:
            return reason, None
    if not volume_null and volume is None:
        return "bad_volume", None
    return None, (fields[0].replace("-", " "), price, year, mileage, volume, fields[10], fields[11])


# Number-like texts that the rules accept or reject; made up for the test.
NUMBER_TEXTS = st.sampled_from(
    [
        "7000", " 7000", "7000 ", "\t7000", "+7000", "-5", "007000", "7000.0", "7e3", "", " ", "nan", "NaN",
        "-nan", "inf", "-Infinity", "INF", "1d", "0x10", "1_000", "5.", ".5", "1.5e5", "1e400", "-0",
        "9223372036854775807", "9223372036854775808", "-9223372036854775808", "12,5", "١٢", " 7000",
        "7000\r", "7000 ", "\x0b1.5", "e5", ".", "+.", "1e", "1.5E-3",
    ]
)
TEXTS = st.sampled_from(["audi", "alfa-romeo", "", " front", "Front", "rear ", "all", "a,b", "x-y-z", "ü"])


@st.composite
def lines(draw):
    n = draw(st.integers(9, 13))
    fields = []
    for i in range(n):
        fields.append(draw(NUMBER_TEXTS if i in (2, 3, 5, 7) else TEXTS))
    return ",".join(fields)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(lines(), min_size=1, max_size=40, unique=True))
def test_parser_matches_plain_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r for r in parse_listing_text(df).collect()}
    for value in values:
        reason, parsed = rules_parse(value)
        row = got[value]
        assert row.reason == reason, (value, row.reason, reason)
        if parsed is None:
            continue
        make, price, year, mileage, volume, drive_unit, segment = parsed
        assert (row.make, row.price, row.year, row.drive_unit, row.segment) == (make, price, year, drive_unit, segment)
        for got_v, want_v in ((row.mileage, mileage), (row.volume, volume)):
            if want_v is None:
                assert got_v is None
            elif math.isnan(want_v):
                assert math.isnan(got_v)
            else:
                assert got_v == want_v, (value, got_v, want_v)

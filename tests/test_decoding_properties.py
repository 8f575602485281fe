"""Ride decoding against a plain-Python statement of the rules, on generated bodies."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import envelopes
from fareflow.operators.decoding import decode_rides, decode_rides_strict

FIELDS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "tpep_pickup_datetime"]
INTEGER_FIELDS = {"PULocationID": 2**31, "DOLocationID": 2**31, "tpep_pickup_datetime": 2**63}

# A field is absent, or holds one of these JSON values.
values = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40), st.sampled_from([132.0, 1.5, -3.25, 0.0]),
    st.sampled_from(['"7.3"', '"12"', '"abc"']), st.just({"nested": 1}))
bodies = st.dictionaries(st.sampled_from(FIELDS + ["note"]), values, max_size=6)


def _render(fields: dict) -> str:
    parts = []
    for k, v in fields.items():
        if isinstance(v, str):
            parts.append(f'"{k}": {v}')
        else:
            parts.append(f'"{k}": {json.dumps(v)}')
    return "{" + ", ".join(parts) + "}"


def _number(v, strict):
    """The number a JSON value stands for, or None when it is not readable as one."""
    if isinstance(v, bool) or isinstance(v, dict):
        return None
    if isinstance(v, (int, float)):
        return v
    if isinstance(v, str) and not strict:
        try:
            return float(json.loads(v))
        except ValueError:
            return None
    return None


def _expected(fields: dict, strict: bool):
    if strict:
        missing = [f for f in FIELDS if f not in fields]
        if missing:
            return "missing_field", None
        if set(fields) != set(FIELDS):
            return "extra_field", None
    out = {}
    for f in FIELDS:
        if f not in fields or fields[f] is None:
            out[f] = None
            continue
        n = _number(fields[f], strict)
        if n is None or (isinstance(n, float) and math.isnan(n)):
            return "bad_value", None
        if f in INTEGER_FIELDS:
            if n != math.floor(n) or not -INTEGER_FIELDS[f] <= n < INTEGER_FIELDS[f]:
                return "bad_value", None
            n = int(n)
        out[f] = n
    if not strict and out["tpep_pickup_datetime"] is None:
        return "missing_time", None
    return None, out


@settings(max_examples=6, deadline=None)
@given(st.lists(bodies, min_size=1, max_size=25))
def test_decoders_follow_the_rules(spark, generated):
    texts = [_render(b) for b in generated]
    env = envelopes(spark, "rides", [(0, i, t, 0) for i, t in enumerate(texts)])
    for decoder, strict in ((decode_rides, False), (decode_rides_strict, True)):
        got = {r.offset: r for r in decoder(env).collect()}
        for i, fields in enumerate(generated):
            reason, values_ = _expected(fields, strict)
            row = got[i]
            assert row.reject_reason == reason, (texts[i], strict, row.reject_reason)
            if reason is None:
                for f in FIELDS:
                    want = values_[f]
                    have = getattr(row, f)
                    assert (have is None and want is None) or math.isclose(have, want), (texts[i], f)

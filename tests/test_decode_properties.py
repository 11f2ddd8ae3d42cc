"""Activity and person decoding against Python's strict JSON reader on generated messages."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamland.operators.activity import ATTRIBUTES, decode_activity
from streamland.operators.persons import decode_persons
from tests.topics import topic_df, topic_rows

LONG = 2**63

scalar = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6),
    st.sampled_from(["17", "+17", "-3", " 5", "1e3", "9223372036854775808", "2024-03-01", ""]),
)
value = st.recursive(scalar, lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.text(max_size=3), kids, max_size=3)), max_leaves=4)
keys = st.sampled_from(["uuid", "pkg", "channel", "bdModel", "rectime", "id", "name", "age", "statdate", "Uuid", "x"])


def _render(pairs, wrap):
    body = "{" + ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in pairs) + "}"
    return wrap[0] + body + wrap[1]


message = st.one_of(
    st.builds(_render, st.lists(st.tuples(keys, value), max_size=6),
              st.sampled_from([("", ""), ("  ", "\n"), ("\t", " "), ("", " x"), ("[", "]"), ("", "}"), ("", " x}"), ("", "{}"), ("", ',"b":{}'), ("", ", 0] {}")])),
    st.sampled_from(["{bad", "[1]", "null", '"s"', "{'uuid':'a'}", '{"uuid":"a",}', '{"rectime":NaN}', "", "  "]),
    st.none(),
)


def _strict(text):
    """Python's reading of a message: the object (last key wins) or None."""
    if text is None:
        return None
    t = text.strip(" \t\n\r")
    if not (t.startswith("{") and t.endswith("}")):
        return None

    def bad_constant(c):
        raise ValueError(c)

    try:
        v = json.loads(t, object_pairs_hook=dict, parse_constant=bad_constant)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _as_int(v, bits):
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if lo <= v <= hi else None
    if isinstance(v, str):
        import re

        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            return n if lo <= n <= hi else None
    return None


def _as_str(v):
    return v if isinstance(v, str) else None


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(message, min_size=1, max_size=25))
def test_activity_decoding_matches_strict_json(spark, messages):
    got = decode_activity(topic_df(spark, topic_rows(messages)), 0).orderBy("msg_offset").collect()
    for text, row in zip(messages, got):
        obj = _strict(text)
        if obj is None:
            assert row["status"] == ("null value" if text is None else "malformed"), text
            continue
        want = tuple(_as_str(obj.get(k)) for k in ("uuid", *ATTRIBUTES)) + (_as_int(obj.get("rectime"), 64),)
        assert (row["uuid"], *[row[a] for a in ATTRIBUTES], row["rectime"]) == want, text
        assert row["status"] == (None if want[0] is not None else "no uuid"), text


@SETTINGS
@given(st.lists(message, min_size=1, max_size=25))
def test_person_decoding_matches_strict_json(spark, messages):
    got = decode_persons(topic_df(spark, topic_rows(messages))).orderBy("msg_offset").collect()
    for text, row in zip(messages, got):
        obj = _strict(text)
        if obj is None:
            assert row["reason"] is not None, text
            continue
        want = (_as_int(obj.get("id"), 32), _as_str(obj.get("name")), _as_int(obj.get("age"), 32), _as_str(obj.get("statdate")))
        assert (row["id"], row["name"], row["age"], row["statdate_text"]) == want, text


name = st.sampled_from(["shop", "crm", "a_1", "Shop", "shop;x", " page_view", "", "9"])
payload_value = st.one_of(value, st.dictionaries(st.sampled_from(["a", "b", "c"]), value, max_size=3))


def _envelope(project, table, data, data_as_text, tail, drop, wrap):
    parts = {"project": project, "table": table, "data": json.dumps(data) + tail if data_as_text else data}
    pairs = [(k, v) for k, v in parts.items() if k != drop]
    return wrap[0] + "{" + ",".join(json.dumps(k) + ":" + json.dumps(v) for k, v in pairs) + "}" + wrap[1]


envelope = st.builds(
    _envelope,
    st.one_of(st.none(), name, st.integers(0, 3)),
    st.one_of(st.none(), name),
    payload_value,
    st.booleans(),
    st.sampled_from(["", "", "}", " x}", "{}", ", 0] {}"]),
    st.sampled_from([None, None, None, "data", "project"]),
    st.sampled_from([("", ""), (" ", "\n")]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(envelope, message), min_size=1, max_size=25))
def test_envelope_rules_match_plain_python(spark, messages):
    from streamland.operators.envelopes import decode_envelopes
    from tests import brute_router as B

    got = decode_envelopes(topic_df(spark, topic_rows(messages))).orderBy("msg_offset").collect()
    for text, row in zip(messages, got):
        reason, p, t, cells = B.classify(text)
        assert row["reason"] == reason, text
        if reason is None:
            assert {k: B.parse_cell_text(v) for k, v in row["cells"].items()} == {
                k: B.cell_text(v) for k, v in cells.items()
            }, text

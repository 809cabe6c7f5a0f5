"""Boundary tests for each validation rule. The invalid request bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from beaconlake.operators import validation
from beaconlake.operators.envelopes import with_envelope
from tests.compare import collect_records
from tests.tables import to_dataframe, request


def make_envelope(**fields) -> dict:
    return {"eventType": "click", **fields}


def make_data_of_size(size: int, prefix: str = "") -> dict:
    data = {"list": [1, 2.0, None], "text": prefix}
    return {**data, "text": prefix + "x" * (size - len(json.dumps(data)))}


CASES = {
    "minimal": (make_envelope(), ""),
    "nulls are absent": (make_envelope(url=None, events=None, eventData=None), ""),
    "empty type and url": (make_envelope(eventType="", url=""), ""),
    "last repeated key counts": ('{"eventType":1,"eventType":"a"}', ""),
    "last repeated key is null": ('{"eventType":"a","eventType":null}', "missing_type"),
    "names are case-sensitive": ({"eventtype": "a"}, "missing_type"),
    "outer white space": (' \n{"eventType":"a"}\t', ""),
    "no body": (None, "bad_json"),
    "list": ('[{"eventType":"a"}]', "bad_json"),
    "quoted object": (json.dumps('{"eventType":"a"}'), "bad_json"),
    "single quotes": ("{'eventType':'a'}", "bad_json"),
    "trailing comma": ('{"eventType":"a",}', "bad_json"),
    "trailing text": ('{"eventType":"a"} x', "bad_json"),
    "trailing bracket": ('{"eventType":"a"}]', "bad_json"),
    "second value": ('{"eventType":"a"},1', "bad_json"),
    "not a number": ('{"eventType":"a","x":NaN}', "bad_json"),
    "raw line break": ('{"eventType":"a\nb"}', "bad_json"),
    "numeric type": (make_envelope(eventType=7), "wrong_type"),
    "data is a list": (make_envelope(eventData=[]), "wrong_type"),
    "events is text": (make_envelope(events="[]"), "wrong_type"),
    "long object as id": (
        make_envelope(sessionId={"a": "x" * 300}),
        "too_wide,wrong_type",
    ),
    "type fits": (make_envelope(eventType="😀" * 50), ""),
    "type too wide": (make_envelope(eventType="x" * 51), "too_wide"),
    "type at wire limit": (make_envelope(eventType="x" * 100), "too_wide"),
    "type too long": (make_envelope(eventType="x" * 101), "too_long,too_wide"),
    "ids fit": (
        make_envelope(sessionId="x" * 100, visitorId="x" * 100, siteId="x" * 100),
        "",
    ),
    "visitor too wide": (make_envelope(visitorId="x" * 101), "too_wide"),
    "site too long": (make_envelope(siteId="x" * 201), "too_long,too_wide"),
    "path fits": (make_envelope(path="x" * 500, timestamp="x" * 50), ""),
    "path at wire limit": (make_envelope(path="x" * 1000), "too_wide"),
    "time too long": (make_envelope(timestamp="x" * 51), "too_long"),
    "url fits": (make_envelope(url="http://".ljust(2000, "x")), ""),
    "url too long": (make_envelope(url="https://".ljust(2001, "x")), "too_long"),
    "scheme in capitals": (make_envelope(url="HTTP://a.example"), "bad_url"),
    "100 children": (make_envelope(events=[make_envelope()] * 100), ""),
    "101 children": (make_envelope(events=[make_envelope()] * 101), "too_many_events"),
    "data fits": (make_envelope(eventData=make_data_of_size(10_000)), ""),
    "data too large": (
        make_envelope(eventData=make_data_of_size(10_001)),
        "data_too_large",
    ),
    "escaped data fits": (
        make_envelope(eventData=make_data_of_size(10_000, 'é😀\n",:' * 400)),
        "",
    ),
    "short body, large escaped data": (
        json.dumps(
            make_envelope(eventData=make_data_of_size(10_001, "\x7f" * 1660)),
            ensure_ascii=False,
        ),
        "data_too_large",
    ),
    "metadata is unlimited": (
        make_envelope(batchMetadata=make_data_of_size(50_000)),
        "",
    ),
    "null child": (make_envelope(events=[None]), "bad_child"),
    "blank child": (
        make_envelope(events=[make_envelope(eventType="\u3000")]),
        "bad_child",
    ),
    "large child": (
        make_envelope(events=[make_envelope(eventData=make_data_of_size(10_001))]),
        "bad_child",
    ),
    "padded child too wide": (
        make_envelope(events=[make_envelope(eventType="x".ljust(51))]),
        "too_wide",
    ),
    "all reasons": (
        {"url": "x", "events": [1], "path": 1},
        "bad_child,bad_url,missing_type,wrong_type",
    ),
}


@pytest.fixture(scope="module")
def reasons(spark):
    requests = [
        request(request_id, body) for request_id, (body, _) in enumerate(CASES.values())
    ]
    parsed_df = with_envelope(to_dataframe(spark, "collect_requests", requests))
    rejected_df = validation.rejected_requests(parsed_df, validation.storage_rules())
    return {
        list(CASES)[row["request_id"]]: row["reasons"]
        for row in collect_records(rejected_df)
    }


@pytest.mark.parametrize("case", CASES)
def test_rejection_reasons(reasons, case):
    assert reasons.get(case, "") == CASES[case][1]

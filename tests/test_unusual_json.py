"""Test validation, storage, search and export of valid JSON that VARIANT cannot represent.

All secrets are synthetic, and the malformed documents are intentional.
"""

from __future__ import annotations

import json
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beaconlake.functions import json_text
from beaconlake.functions.json_values import VARIANT_DEPTH, outline
from beaconlake.plans.catalog import all_plans
from beaconlake.sources.lake import Lake
from beaconlake.sources.stored import EVENTS_LOG
from tests.compare import column, collect_records
from tests.tables import evaluate_column_function, make_event, request, write_tables

EDGE_CASE_VALUES = [
    r'"ab\ud83d"',
    "1" * 40,
    "1e999",
    "7" * 1200,
    "12" * 10 + ".0",
    f"0.1{1:040}",
]
JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text(st.characters()),
    lambda inner: st.lists(inner) | st.dictionaries(st.text('a"\\[}é'), inner),
)


def make_nested_json(depth: int, inner: str = '{"pwd":"hush"}') -> str:
    return '{"":' * depth + inner + "}" * depth


def make_envelope(event_data: str, more: str = "") -> str:
    return f'{{"eventType":"a","eventData":{event_data}{more}}}'


def batch(*children: str, more: str = "") -> str:
    return f'{{"eventType":"batch","events":[{",".join(children)}]{more}}}'


def run(spark, plan: str, data_dir: str, **options) -> list[dict]:
    result_df = all_plans()[plan](spark, data_dir, **options)
    return collect_records(result_df.orderBy(*result_df.columns[:2]))


def write_request_bodies(base_dir: Path, bodies: list[str]) -> str:
    return write_tables(
        base_dir / "data", collect_requests=list(map(request, count(), bodies))
    )


def parse_json_exact(text: str) -> object:
    return json.loads(text, parse_float=Decimal)


@given(JSON_STRATEGY, st.sampled_from([0, 198, 199, 200, 401]))
def test_json_round_trip_matches_standard_library(value, depth):
    for level in range(depth):
        value = [1, value, []] if level % 2 else {"a": {}, "b": value}
    parsed = json_text.load(json.dumps(value, indent=1 if depth < 200 else None))
    assert json.loads(json_text.dump(parsed)) == json.loads(json.dumps(value))
    assert json_text.escaped_size(parsed) == len(json.dumps(value))


@pytest.mark.parametrize("depth", [0, 199, 200, 500])
@pytest.mark.parametrize(
    "broken", ["NaN", "[-Infinity]", "[1,]", "[[]", "[]]", "-[]", "[][]"]
)
def test_invalid_json_is_rejected_at_any_depth(depth, broken):
    with pytest.raises(ValueError):
        json_text.load(make_nested_json(depth, broken))


def test_outline_changes_only_content_exceeding_variant_limits(spark):
    supported_json = '{"a":["]}","' + "1" * 2000 + '",1e5]}'
    truncated = make_nested_json(VARIANT_DEPTH - 1, "{}")
    expected_by_input = {
        supported_json: supported_json,
        f'["é😀",{make_nested_json(450)},{make_nested_json(VARIANT_DEPTH, "1")},2]': f'["é😀",{truncated},{truncated},2]',
        f'{{"{"k" * 60_000}":{"7" * 1200}}}': f'{{"":{"7" * 320}}}',
    }
    assert evaluate_column_function(spark, outline, list(expected_by_input)) == list(
        expected_by_input.values()
    )


def test_deeply_nested_bodies_are_validated_expanded_redacted_and_stored(
    spark, tmp_path
):
    depths = [401, 990, 1400]
    bodies = [
        batch(
            make_envelope(make_nested_json(n)),
            more=f',"page":{make_nested_json(n, "1")},"x":0',
        )
        for n in depths
    ]
    data_dir = write_request_bodies(
        tmp_path,
        [*bodies, make_envelope(make_nested_json(990, "[1,]")), make_nested_json(990)],
    )
    redacted = [make_nested_json(depth, '{"pwd":"[REDACTED]"}') for depth in depths]

    reasons = [row["reasons"] for row in run(spark, "validate_requests", data_dir)]
    assert reasons == ["", "", "", "bad_json", "missing_type"]
    parsed = run(spark, "parse_envelopes", data_dir)
    assert [(row["child_count"], row["unknown_keys"]) for row in parsed[:3]] == [
        (1, "x")
    ] * 3
    children = run(spark, "expand_batches", data_dir)[1:6:2]
    assert [row["page"] for row in children] == [
        make_nested_json(depth, "1") for depth in depths
    ]
    for plan in ("redact_payloads", "ingest_events"):
        assert [
            row["event_data"] for row in run(spark, plan, data_dir)[1:6:2]
        ] == redacted


def test_ingest_preserves_edge_case_values(spark, lake, tmp_path):
    event_data = [
        f'{{"v":{value},"{key}":0}}'
        for value in EDGE_CASE_VALUES
        for key in ("plain", "pwd")
    ]
    data_dir = write_request_bodies(
        tmp_path, [batch("7", make_envelope(text)) for text in event_data]
    )
    expected = [
        parse_json_exact(text.replace('"pwd":0', '"pwd":"[REDACTED]"'))
        for text in event_data
    ]

    children = run(spark, "ingest_valid_children", data_dir, lake_dir=lake.root)[1::2]
    assert [parse_json_exact(row["event_data"]) for row in children] == expected
    redacted = run(spark, "redact_payloads", data_dir)[2::3]
    assert [parse_json_exact(row["event_data"]) for row in redacted] == expected
    stored_events = collect_records(
        Lake(spark, lake.root).read(EVENTS_LOG).orderBy("request_id", "seq")
    )
    payloads = [parse_json_exact(row["raw_event_data"]) for row in stored_events]
    assert [
        envelope["events"][0]["eventData"] for envelope in payloads[::2]
    ] == expected
    assert [child["eventData"] for child in payloads[1::2]] == expected


def test_size_limit_is_independent_of_jvm_number_formatting(spark, tmp_path):
    def make_padded_envelope(number: str, extra_bytes: int) -> str:
        numbers = [number] * (9900 // (len(json.dumps(float(number))) + 2))
        event_data = f'{{"a":[{",".join(numbers)}],"b":""}}'
        padding = "x" * (10_000 - len(json.dumps(json.loads(event_data))) + extra_bytes)
        return make_envelope(event_data.replace('""', f'"{padding}"'))

    numbers = "10000000.0 1e-07 0.00001 1E2 20.0 2.50 0.0001 1000000.0 -0.0".split()
    events = [
        make_padded_envelope(number, extra_bytes)
        for number in numbers
        for extra_bytes in (0, 1)
    ]
    data_dir = write_request_bodies(tmp_path, [*events, *map(batch, events)])
    expected_valid = [True, False] * len(numbers)
    assert [
        row["valid"] for row in run(spark, "validate_requests", data_dir)
    ] == expected_valid * 2
    assert [
        row["valid"] for row in run(spark, "validate_child_events", data_dir)
    ] == expected_valid


def test_exports_and_reports_include_edge_case_payloads(spark, tmp_path):
    nested_values = [
        make_nested_json(depth, "1") for depth in (VARIANT_DEPTH - 2, 1100)
    ]
    values = [*EDGE_CASE_VALUES, *nested_values, f'{{"{"k" * 60_000}":1}}']
    payloads = [
        make_envelope(f'{{"x":{value},"depth":50}}', ',"events":[1]')
        for value in values
    ]
    events = [
        make_event(n, raw_event_data=text, event_type="scroll", session_id=str(n))
        for n, text in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, events_log=events)

    exported = run(spark, "export_run_json", data_dir)
    assert [row["raw_event_data"] for row in exported] == payloads * 2
    patterns = {"halfway": {"eventData": {"depth": 50}, "events": [1]}}
    matches_df = all_plans()["payload_containment_search"](
        spark, data_dir, patterns=patterns
    )
    assert column(matches_df, "id") == list(range(len(events)))
    assert run(spark, "scroll_depth_milestones", data_dir)[0]["reached_50"] == len(
        events
    )
    profile_rows = run(spark, "payload_schema_profile", data_dir)
    profile = {row["key_path"]: row["events"] for row in profile_rows}
    assert (
        profile["depth"],
        profile["x" + "." * 1100],
        profile["x." + "k" * 60_000],
    ) == (9, 1, 1)

"""Edge-case tests for column functions. All secrets and malformed inputs are synthetic."""

from __future__ import annotations

import json
import uuid
from decimal import Decimal
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import parse_json, to_json

from beaconlake.functions import json_trees, json_values
from beaconlake.functions.addresses import ip_version
from beaconlake.functions.text import folder_name, name_based_uuid, strip
from beaconlake.functions.times import format_iso_timestamp, parse_iso
from beaconlake.functions.web import declared_too_large, origin_domain, query_parameter
from beaconlake.operators.envelopes import redact_event_data
from tests.models import wire
from tests.odd_rows import random_json_value
from tests.tables import to_dataframe, evaluate_column_function, request, parse_utc

JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.text()
    | st.just(20.0),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=12,
)


def assert_cases(spark, function, cases: dict):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_parse_iso_parses_valid_timestamps(spark):
    cases = {
        "2025-03-01": "2025-03-01T00:00",
        "20240229": "2024-02-29T00:00",
        "2025-03-01 08:05": "2025-03-01T08:05",
        "2025-03-01T0805Z": "2025-03-01T08:05",
        "20250301T080509.5": "2025-03-01T08:05:09.5",
        "2025-03-01T08:05:09.123456999Z": "2025-03-01T08:05:09.123456",
        "2025-03-01T08:05:09+02": "2025-03-01T06:05:09",
        "2025-03-01T08:05:09-0030": "2025-03-01T08:35:09",
        "2025-03-01T08:05:09+23:59": "2025-02-28T08:06:09",
        "1500-01-01T00:00:00": "1500-01-01T00:00",
    }
    assert_cases(
        spark,
        parse_iso,
        {text: parse_utc(expected) for text, expected in cases.items()},
    )


def test_parse_iso_returns_null_for_invalid_timestamps(spark):
    texts = [
        None,
        "",
        "2025",
        "2025-03",
        "12:30:00",
        "2025-W10-1",
        "2025-0301",
        "1740816309",
    ]
    texts += [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-03-01T24:00",
        "2025-03-01T23:59:60",
    ]
    texts += [
        "2025-03-01T08",
        "2025-03-01T08:05.5",
        "2025-03-01T08:05+24",
        "2025-03-01t08:05",
    ]
    texts += [" 2025-03-01", "2025-03-01\n", "2025-03-01T08:05 UTC", "２０２５-03-01"]
    texts += ["0001-01-01T00:00+01", "9999-12-31T23:59-01"]
    assert_cases(spark, parse_iso, dict.fromkeys(texts))


def test_format_iso_timestamp_omits_fractional_seconds_only_when_zero(spark):
    texts = ["2025-03-01T08:05:09+00:00", "2025-03-01T08:05:09.120000+00:00"]
    assert_cases(
        spark,
        lambda col: format_iso_timestamp(parse_iso(col)),
        {None: None, **dict(zip(texts, texts))},
    )


def test_ip_version_matches_standard_library(spark):
    rng = Random(1)
    hextets = ["0", "aB", "ffff"] * 5 + ["", "", "12345", "g", "1.2.3.4"]
    octets = ["0", "9", "99", "199", "249", "255"] * 3 + ["256", "01", "", "-1"]
    addresses = [
        ":".join(rng.choices(hextets, k=rng.randrange(1, 11))) for _ in range(20_000)
    ]
    addresses += [
        ".".join(rng.choices(octets, k=rng.randrange(3, 6))) for _ in range(2000)
    ]
    addresses += [
        None,
        "::",
        "[::1]",
        "fe80::1%eth0",
        "1.2.3.4:80",
        "1.2.3.4\n",
        "1:2:3:4:5:6:7::",
    ]
    assert_cases(
        spark, ip_version, {address: wire.ip_version(address) for address in addresses}
    )


def test_strip_removes_only_unicode_whitespace(spark):
    assert_cases(
        spark,
        strip,
        {"\t\xa0a b\u3000\n": "a b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_content_length_must_be_all_digits(spark):
    unflagged_lengths = [
        "1048576",
        "0001048576",
        "2e9",
        "+2000000",
        " 2000000",
        "2000000\n",
        "",
        None,
    ]
    cases = {
        **dict.fromkeys(unflagged_lengths, False),
        "1048577": True,
        "9" * 400: True,
    }
    assert_cases(spark, declared_too_large, cases)


def test_origin_domain_strips_scheme_and_port_before_lowercasing(spark):
    cases = {
        "https://A.example:8443": "a.example",
        "HTTPS://a.example": "https",
        "": None,
    }
    assert_cases(spark, origin_domain, cases)


def test_query_parameter_returns_first_value_without_decoding(spark):
    cases = {
        "?a=x%20y&a=2": "x%20y",
        **dict.fromkeys(["?a=&a=2", "?ba=1#a=2", "#?a=1", "a=1"]),
    }
    assert_cases(spark, lambda url: query_parameter(url, "a"), cases)


def test_folder_names_are_safe_and_distinct(spark):
    values = [
        None,
        "",
        "~null",
        "a",
        "A",
        "a/b",
        "a b",
        "..",
        "é",
        "x" * 300,
        "x" * 301,
        "a\n",
    ]
    names = evaluate_column_function(
        spark, folder_name, [*values, "__HIVE_DEFAULT_PARTITION__"]
    )
    assert len({name.lower() for name in names}) == len(names)
    assert all(
        name.isascii() and "/" not in name and len(name) <= 100 for name in names
    )
    assert names[3] == "a"


def test_name_based_uuids_are_deterministic_and_well_formed(spark):
    ids = evaluate_column_function(spark, name_based_uuid, ["1", "2", "1"])
    assert ids[0] == ids[2] != ids[1]
    assert [str(uuid.UUID(text, version=3)) for text in ids] == ids


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_STRATEGY, min_size=10, max_size=40))
def test_escaped_size_matches_json_dumps_length(spark, documents):
    def compute_size(col):
        return json_values.escaped_size(
            to_json(parse_json(json_values.keep_fractions(col)))
        )

    texts = [json.dumps([value], ensure_ascii=False) for value in documents]
    assert evaluate_column_function(spark, compute_size, texts) == [
        len(json.dumps([value])) for value in documents
    ]


def test_keep_fractions_ignores_string_literals(spark):
    long_array_prefix = "[" + '"a.0,",1.5,' * 50_000
    cases = {
        '{"a":1.0,"b":"2.0, \\"3.0]","c":[4.00 ,5.05]}': (
            '{"a":1.0e0,"b":"2.0, \\"3.0]","c":[4.00e0 ,5.05]}'
        ),
        long_array_prefix + "2.0]": long_array_prefix + "2.0e0]",
    }
    assert evaluate_column_function(
        spark, json_values.keep_fractions, list(cases)
    ) == list(cases.values())


def test_depth_counts_brackets_outside_strings(spark):
    cases = {
        '[{"a":1},{"a":2},[]]': True,
        '["[[[\\"[[[",[]]': True,
        '["' + '\\"[' * 300_000: True,
        '[{"a":[]},{}]': False,
        "[[[": False,
    }
    results = evaluate_column_function(
        spark, lambda col: json_values.is_within_depth(col, 2), list(cases)
    )
    assert results == list(cases.values())


def test_containment_compares_type_and_value(spark):
    def make_predicate(pattern):
        return lambda col: json_values.contains(parse_json(col), pattern)

    assert_cases(
        spark,
        make_predicate([2]),
        {"[2.0]": True, '["2"]': False, "[[2]]": False, "2": False},
    )
    assert_cases(
        spark,
        make_predicate({"a.b'\"": None}),
        {'{"a.b\'\\"":null}': True, "{}": False},
    )
    has_object_and_array = make_predicate({"a": {}, "b": []})
    assert_cases(
        spark,
        has_object_and_array,
        {'{"a":{},"b":[1]}': True, '{"a":[],"b":[]}': False},
    )
    assert_cases(
        spark, make_predicate(2**53 + 1), {str(2**53 + 1): True, str(2**53): False}
    )
    assert_cases(spark, make_predicate(1), {"true": False, "1.4": False, "1e0": True})


def redact(spark, event_data: list[str]) -> list[tuple]:
    requests = [
        request(n, f'{{"eventData":{text}}}') for n, text in enumerate(event_data)
    ]
    redacted_df = redact_event_data(to_dataframe(spark, "collect_requests", requests))
    return [row[2:] for row in sorted(redacted_df.collect())]


def test_redaction_matches_recursive_reference_and_is_idempotent(spark):
    def redact_payloads(payloads):
        return [text or "null" for text, _, _ in redact(spark, payloads)]

    rng = Random(2)
    documents = [random_json_value(rng, 8) for _ in range(3000)]
    first_pass = redact_payloads(
        [json.dumps(value, ensure_ascii=False, indent=0) for value in documents]
    )
    assert list(map(json.loads, first_pass)) == [
        wire.redact(value, []) for value in documents
    ]
    assert list(map(json.loads, redact_payloads(first_pass))) == list(
        map(json.loads, first_pass)
    )


def test_redaction_handles_deeply_nested_json(spark):
    def make_nested_json(innermost):
        return '{"a":' * 990 + innermost + "}" * 990

    assert redact(spark, [make_nested_json('{"pwd":1}')]) == [
        (make_nested_json('{"pwd":"[REDACTED]"}'), 1, 0)
    ]


def test_scrubbing_detects_escaped_keys_and_preserves_other_fields(spark):
    other_fields = '"n":0.12345678901234567890123,"big":1e400,"half":"\\ud800"'
    payload = '{"eventData":[{"\\u0070wd":1}],' + other_fields + "}"
    [result] = evaluate_column_function(spark, json_trees.scrubbing, [payload])
    expected = '{"eventData":[{"pwd":"[REDACTED]"}],' + other_fields + "}"
    assert (result["leaks"], result["leaked_keys"]) == (1, "pwd")
    assert json.loads(result["text"], parse_float=Decimal) == json.loads(
        expected, parse_float=Decimal
    )


def test_leak_prefilter_skips_only_clean_payloads(spark):
    cases = {
        '{"eventData":{"a":[{"myToken" : null}]}}': True,
        '{"event\\u0044ata":{"pwd":1},"events":[{"eventData":{}}]}': True,
        '{"eventData":{"\N{KELVIN SIGN}EY":1}}': True,
        '{"eventData":{"pwd":"[REDACTED] not quite"}}': True,
        '{"eventData":{"pwd": "[REDACTED]","field":"email"}}': False,
        '{"token":1,"eventData":{}}': False,
    }
    assert_cases(spark, json_trees.may_leak, cases)

"""Generate seeded edge-case tables with nulls, ties, duplicates, skewed keys and boundary values.

All test data is synthetic, including the secrets and the malformed text.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.tables import MICROSECOND, NOW, ago

CLIENTS = ["acorn"] * 6 + ["Acorn", "birch", "cédre", "no config", "", None]
CLIENTS += ["unknown_a.example", "unauthorized_", "error_b.example", "Error_b.example"]
DOMAINS = [
    "a.example",
    "b.example",
    "c.example",
    "d.example",
    "e.example",
    "A.example",
    "",
]
VISITORS = (
    [f"v{number}" for number in range(25)]
    + ["robot"] * 10
    + ["", "undefined", "😀", None]
)
SESSIONS = (
    [f"s{number}" for number in range(150)] + ["undefined"] * 70 + ["", None, None]
)
TEXTS = [
    "a",
    "A",
    " a ",
    "",
    'say "x", y',
    "two\r\nlines",
    "back\\slash",
    "é😀",
    "1.0, 2.0]",
]
KEYS = [
    "a",
    "b",
    "a.b",
    "",
    "Hotel",
    "user_email",
    "PWD",
    "\N{KELVIN SIGN}ey",
    'q"pass',
    "é",
]
SCALARS = [
    None,
    True,
    False,
    0,
    2,
    2.0,
    2.5,
    -7,
    10**30,
    "2",
    "[REDACTED]",
    "x" * 100,
    "😀" * 101,
]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.01",
    "256.1.1.1",
    "::1",
    "1::2::3",
    "::FFFF:1.2.3.4",
    "",
    None,
]
URLS = [
    "https://a.example/?utm_source=news&utm_medium=email&utm_campaign=a%20b",
    "https://a.example/?utm_source=&utm_source=second",
    "https://a.example/?x=1?utm_source=no&utm_source=ads#utm_medium=no",
    "https://a.example/#?utm_source=fragment",
    "?xutm_source=no&UTM_SOURCE=no&utm_medium=a=b\n",
    "https://a.example/",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    *(
        "2025-03-01T08:05:09.123456789Z",
        "2025-03-01 08:05+0530",
        "20250301T080509-23",
        "20250301",
    ),
    *("2025-02-30", "2025-03-01T24:00", "2025-03", " 2025-03-01", "", "x" * 50, None),
]


def generate_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    steps = _random_load_steps(rng)
    return {
        "events_log": [
            _random_event(rng, log_id) for log_id in rng.sample(range(-50, 3000), 1500)
        ],
        "collect_requests": _with_duplicates(
            rng, [_random_request(rng, n) for n in range(500)]
        ),
        "access_log": [
            _random_access_row(rng, access_id)
            for access_id in rng.sample(range(4000), 4000)
        ],
        "service_logs": _with_duplicates(
            rng, [_random_log_message(rng) for _ in range(400)]
        ),
        "export_receipts": _with_duplicates(rng, _random_receipts(rng)),
        "subject_requests": [_random_ticket(rng, ticket_id) for ticket_id in range(30)],
        "load_steps": steps,
        "load_requests": _with_duplicates(rng, _random_load_requests(rng, steps)),
        "monitor_snapshots": [
            _random_snapshot(rng, snapshot_id) for snapshot_id in range(300)
        ],
        "domain_registry": _make_registry(),
        "registry_changes": _with_duplicates(
            rng, [_random_registry_change(rng, n) for n in range(40)]
        ),
        "tenant_configs": _make_tenants(),
    }


def random_json_value(rng: Random, max_depth: int = 4) -> object:
    """Return a random JSON value whose objects use sensitive and edge-case keys."""
    draw = rng.random()
    if max_depth and draw < 0.5:
        return _random_json_object(rng, max_depth)
    if max_depth and draw < 0.65:
        return [random_json_value(rng, max_depth - 1) for _ in range(rng.randrange(3))]
    return rng.choice(SCALARS + TEXTS)


def _random_json_object(rng: Random, max_depth: int) -> dict:
    return {
        key: random_json_value(rng, max_depth - 1)
        for key in rng.sample(KEYS, rng.randrange(4))
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    boundary = ago(
        hours=rng.choice([0, 1, 15, 24, 7 * 24, 19 * 24 + 15, 30 * 24, 31 * 24])
    )
    jitter = timedelta(seconds=rng.randrange(-900, 900))
    return boundary + rng.choice(
        [timedelta(0), MICROSECOND, -MICROSECOND, jitter, jitter]
    )


def _maybe_corrupt(rng: Random, value: object, probability: float = 0.15) -> object:
    return random_json_value(rng, 2) if rng.random() < probability else value


def _random_event_data(rng: Random) -> object:
    item = {"product_id": "p", "quantity": rng.choice([1, 2, 2.0, "2"]), "price": 9.95}
    base_fields = {
        "depth": rng.choice([0, 24.999, 25, 50, 75.0, 100, 100.5, -1]),
        "form_id": rng.choice(["login", "order"]),
        "field": rng.choice(TEXTS[:4]),
        "fields": [
            _maybe_corrupt(rng, rng.choice(TEXTS[:4])) for _ in range(rng.randrange(4))
        ],
        "order_id": f"o{rng.randrange(60)}",
        "currency": rng.choice(["EUR", "eur"]),
        "value": rng.choice([10, 0.25]),
        "items": [_maybe_corrupt(rng, item) for _ in range(rng.randrange(3))],
        "user_tier": rng.choice(["premium", "Premium"]),
        **{
            name: rng.choice(TEXTS)
            for name in ("element", "file", "video_id", "feature")
        },
    }
    sampled_fields = {
        key: _maybe_corrupt(rng, value)
        for key, value in base_fields.items()
        if rng.random() < 0.9
    }
    return _maybe_corrupt(rng, {**sampled_fields, **_random_json_object(rng, 3)}, 0.05)


def _random_event(rng: Random, log_id: int) -> dict:
    event_types = ["pageview"] * 4 + [
        "purchase",
        "add_to_cart",
        "batch",
        "form_focus",
    ] * 2
    event_types += [
        "scroll",
        "form_submit",
        "click",
        "Click",
        "text_copy",
        "video_play",
        "feature_used",
    ]
    child = {
        "eventType": rng.choice(event_types),
        "eventData": random_json_value(rng, 2),
    }
    payload = {
        "eventData": _random_event_data(rng),
        "events": _maybe_corrupt(
            rng, [_maybe_corrupt(rng, child) for _ in range(rng.randrange(4))]
        ),
        "batchMetadata": {"sentOnExit": rng.choice([True, False, 1]), "token": "kept"},
    }
    created_at = _random_timestamp(rng)
    delay = timedelta(seconds=rng.choice([0, -1e-6, 59.999999, 60, 3600, 86400, 1.7e9]))
    return {
        "id": log_id,
        "event_id": f"e{rng.randrange(1300)}",
        "event_type": rng.choice(event_types),
        "session_id": rng.choice(SESSIONS),
        "visitor_id": rng.choice(VISITORS),
        "site_id": rng.choice([*DOMAINS, None]),
        "event_ts": created_at - delay,
        "url": rng.choice(URLS),
        "path": rng.choice([*TEXTS, None]),
        "user_agent": rng.choice([*TEXTS, None]),
        "ip_address": rng.choice([*ADDRESSES, "ab" * 32, "AB" * 32, "ab" * 32 + "\n"]),
        "raw_event_data": json.dumps(
            _maybe_corrupt(rng, payload, 0.03), ensure_ascii=log_id % 2 == 0
        ),
        "created_at": created_at if rng.random() < 0.9 else None,
        "processed_at": _random_timestamp(rng) if rng.random() < 0.5 else None,
        "client_id": rng.choice(CLIENTS),
        "batch_id": rng.choice([None, "hot", f"b{rng.randrange(200)}"]),
        "export_status": rng.choice(["pending", "exported", None]),
    }


def _random_request(rng: Random, request_id: int) -> dict:
    def make_event_fields(event_types: list[str]) -> dict:
        timestamp = rng.choice(TIMESTAMP_STRINGS)
        data = _random_json_object(rng, 4)
        return {
            "eventType": rng.choice(event_types),
            "timestamp": timestamp,
            "eventData": data,
        }

    def fuzz_fields(fields: dict) -> dict:
        sampled_keys = (key for key in fields if rng.random() < 0.97)
        return {key: _maybe_corrupt(rng, fields[key], 0.02) for key in sampled_keys}

    child_types = ["click"] * 30 + ["\u00a0scroll\t"] * 9 + [" ", "x" * 51]
    children = [
        fuzz_fields(make_event_fields(child_types)) for _ in range(rng.randrange(7))
    ]
    envelope = {
        **make_event_fields(["batch"] * 4 + ["Batch", " pageview ", ""]),
        "sessionId": rng.choice([*SESSIONS[-30:], "s" * 101]),
        "visitorId": rng.choice(VISITORS),
        "siteId": rng.choice([*DOMAINS, None]),
        "url": rng.choice(URLS),
        "path": rng.choice(TEXTS),
        "events": [_maybe_corrupt(rng, child, 0.02) for child in children],
        **{
            name: random_json_value(rng, 1)
            for name in ("referrer", "attribution", "browser", "page")
        },
        **dict.fromkeys(rng.sample(["eventtype", "é", "Z"], rng.randrange(3)), 1),
    }
    body = json.dumps(
        fuzz_fields(envelope),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    edge_case_bodies = [
        None,
        "",
        "[]",
        body[:-1],
        body + "]",
        body + " {}",
        '{"eventType":1,' + body[1:],
    ]
    edge_case_bodies += ['{"eventType":"resent"}'] * 6
    return {
        "request_id": request_id,
        "received_at": _random_timestamp(rng),
        "host": rng.choice([*DOMAINS, "a.example:8443", "f.example", None]),
        "content_type": rng.choice(
            ["application/json; x"] * 30 + ["Application/JSON", None]
        ),
        "content_length": rng.choice(
            ["1048576", "-2000000", "x", None] * 9 + ["9" * 30]
        ),
        "user_agent": rng.choice([*TEXTS, None]),
        "x_forwarded_for": rng.choice(
            [*ADDRESSES, "\t10.0.0.2 , 10.0.0.3", ", 10.0.0.3"]
        ),
        "peer_ip": rng.choice(ADDRESSES),
        "body": rng.choice(edge_case_bodies) if rng.random() < 0.2 else body,
    }


def _random_access_row(rng: Random, access_id: int) -> dict:
    paths = [
        "/api/v1/admin/a",
        "/api/v1/config/a",
        "/pixel/a",
        "/pixel/b",
        "/Pixel/a",
        "/collect",
    ]
    offset_seconds = rng.choice(
        [rng.randrange(400), rng.randrange(400), rng.randrange(9000)]
    )
    return {
        "access_id": access_id,
        "received_at": NOW
        + timedelta(seconds=offset_seconds)
        + rng.randrange(2) * MICROSECOND,
        "http_method": rng.choice(["GET", "POST", "OPTIONS", "options"]),
        "path": rng.choice(paths),
        "origin": rng.choice(
            [
                "https://A.example:1",
                "HTTP://a.example",
                "http://c.example",
                "https://",
                "",
                None,
            ]
        ),
        "content_type": rng.choice(["application/json", "text/plain", None]),
        "content_length": rng.choice(["1048576", "1048577", "1048577\n", None]),
        "x_forwarded_for": rng.choice(
            [" 10.0.0.1 , 10.9.9.9"] * 4 + [",", "", None, None]
        ),
        "x_real_ip": rng.choice(["10.0.0.2", "", None]),
        "peer_ip": rng.choice([f"10.1.0.{rng.randrange(90)}", None, None]),
    }


def _random_log_message(rng: Random) -> dict:
    event_count = rng.choice(["0", "4", "5", "007", "1234567890"])
    domain = rng.choice(DOMAINS)
    messages = [
        f"INFO:app:Processing batch with {event_count} individual events",
        f"INFO:app:Bulk inserted {event_count} events",
        "ERROR:app:Database error: POOL Exhausted",
        f"WARNING:app:Domain {domain} not authorized: HTTP 404",
        f"ERROR:app:Failed to get client config for domain {domain}: timed out",
        "",
    ]
    return {
        "collector": rng.choice(["one", "one", "two"]),
        "logged_at": _random_timestamp(rng) - timedelta(days=rng.choice([0, 0, 3])),
        "message": rng.choice([None, "\n".join(rng.sample(messages, 2)), *messages]),
    }


def _random_receipts(rng: Random) -> list[dict]:
    return [
        {
            "export_id": export_id,
            "log_id": log_id,
            "upload_type": upload_type,
            "success": rng.random() < 0.7,
            "uploaded_at": _random_timestamp(rng),
        }
        for log_id in range(400)
        for export_id in ("first", "second")
        for upload_type in ("client", "backup", "Client")
        if rng.random() < 0.5
    ]


def _random_ticket(rng: Random, ticket_id: int) -> dict:
    return {
        "ticket_id": ticket_id,
        "kind": rng.choice(["erase", "erase", "audit", "Erase"]),
        "client_id": rng.choice(CLIENTS),
        "visitor_id": rng.choice([*VISITORS[20:], "stranger"]),
        "requested_at": _random_timestamp(rng),
    }


def _random_load_steps(rng: Random) -> list[dict]:
    return [
        {
            "step_id": step_id,
            "run_id": rng.randrange(14),
            "test_kind": rng.choice(["phased", "ramp", "threaded"]),
            "target_eps": rng.choice([6, 6, 20, 100]),
            "started_at": ago(minutes=rng.randrange(3)),
            "duration_seconds": rng.choice([0.0, -1.0, 10.0, 10.0, 100.0]),
            "cpu_percent": rng.choice([None, 50.0, 75.5]),
            "memory_percent": rng.choice([None, None, 40.0]),
        }
        for step_id in range(50)
    ]


def _random_load_requests(rng: Random, steps: list[dict]) -> list[dict]:
    outcomes = [
        (0, 0),
        (0, 3),
        (1, 0),
        (19, 1),
        (20, 0),
        (21, 1),
        (49, 1),
        (99, 1),
        (300, 0),
    ]
    rows = []
    for step in [*steps, {"step_id": 999, "run_id": 0}]:
        successes, failures = rng.choice(outcomes)
        for status in [200] * successes + rng.choices([500, None], k=failures):
            latency = rng.choice([0.0, 200.0, round(rng.expovariate(0.01), 1)])
            rows.append(
                {
                    "step_id": step["step_id"],
                    "worker": rng.choice([None, 0, 1, 2]),
                    "sent_at": NOW,
                    "batch_size": rng.randrange(8, 12),
                    "response_ms": 100.0 if step["run_id"] == 1 else latency,
                    "http_status": status,
                }
            )
    return rows


def _random_snapshot(rng: Random, snapshot_id: int) -> dict:
    def make_container() -> dict:
        return {
            "name": rng.choice(
                ["FastAPI-1", "postgres", "postgres-fastapi", "proxy", None]
            ),
            "cpu_percent": rng.choice(
                ["12", "130.25%", "5%%", "--", "", " 5%", "1e2%", None]
            ),
        }

    health = {"status": "healthy", "response_time_ms": rng.choice([None, 5.0, 12.5])}
    return {
        "snapshot_id": snapshot_id,
        "monitor_id": rng.choice([0, rng.randrange(60)]),
        "taken_at": _random_timestamp(rng),
        "api_health": rng.choice([None, health, health]),
        "total_events": rng.choice([None, rng.randrange(10**10), rng.randrange(100)]),
        "containers": rng.choice(
            [None, [], [None, make_container()], [make_container(), make_container()]]
        ),
    }


def _make_registry() -> list[dict]:
    entries = [
        (200, "acorn"),
        (200, "birch"),
        (404, "acorn"),
        (None, "acorn"),
        (200, None),
    ]
    entries += [(200, "cédre")]
    return [
        {"domain": domain, "http_status": status, "client_id": client_id}
        for domain, (status, client_id) in zip(DOMAINS, entries)
    ]


def _random_registry_change(rng: Random, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "domain": rng.choice([*DOMAINS[1:], "f.example"]),
        "changed_at": _random_timestamp(rng),
        "removed": rng.random() < 0.3,
        "http_status": rng.choice([200, 200, 403, None]),
        "client_id": rng.choice(["acorn", "birch", None]),
    }


def _make_tenants() -> list[dict]:
    columns = ("client_id", "privacy_level", "ip_collection", "export_format")
    columns += ("export_schedule", "client_bucket", "backup_bucket")
    rows = [
        ("acorn", "gdpr", {"salt": "sél"}, "CSV", "daily", "shared", "shared"),
        ("Acorn", "gdpr", None, None, "Daily", "shared", ""),
        ("birch", "GDPR", {"enabled": True}, "parquet", None, "../up", "backups"),
        (
            "cédre",
            "hipaa",
            {"enabled": False, "hash_required": True},
            " json",
            "hourly",
            "c",
            None,
        ),
        ("", None, {"hash_required": True}, "json", None, "empty id", "backups"),
        ("unauthorized_", "standard", None, "json", None, "", "backups"),
        ("idle\n", "standard", None, "xml", None, None, None),
    ]
    return [dict(zip(columns, row)) for row in rows]

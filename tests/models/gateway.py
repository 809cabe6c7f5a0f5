"""Reference implementations that compute the expected results of the gateway plans."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from operator import itemgetter

from tests.models.wire import too_large
from tests.tables import read_rows

RATE_LIMITS = {"/api/v1/admin/": 30, "/api/v1/config/": 60, "/pixel/": 100}
SECOND = timedelta(seconds=1)


def simulate_rate_limiter(
    rows: list[dict], limits: dict[str, int] = RATE_LIMITS
) -> Iterator[dict]:
    """Yield each request with its rate-limit decision, using a 60-second sliding window of admitted requests."""
    expiries_by_address = defaultdict(list)
    for row in sorted(rows, key=itemgetter("received_at", "access_id")):
        address, now = get_client_address(row), row["received_at"]
        limit = next(
            (n for prefix, n in limits.items() if row["path"].startswith(prefix)), 0
        )
        expiries = expiries_by_address[address] = [
            expiry for expiry in expiries_by_address[address] if expiry >= now
        ]
        is_throttled = 0 < limit <= len(expiries)
        if limit and not is_throttled:
            expiries.append(now + 60 * SECOND)
        retry_after = (expiries[0] - now) // SECOND + 1 if is_throttled else 0
        decision = {
            "rate_limit": limit,
            "admitted": not is_throttled,
            "retry_after": retry_after,
        }
        yield {**row, "address": address, **decision}


def get_client_address(row: dict) -> str | None:
    forwarded_for = row.get("x_forwarded_for")
    return (
        forwarded_for.partition(",")[0].strip()
        if forwarded_for
        else row.get("x_real_ip") or row["peer_ip"]
    )


def rate_limit_admission(folder: str) -> list[dict]:
    columns = ("access_id", "address", "rate_limit", "admitted", "retry_after")
    return [
        {name: row[name] for name in columns}
        for row in _get_rate_limit_decisions(folder)
    ]


def stream_rate_limit(folder: str) -> list[dict]:
    columns = ("access_id", "address", "received_at", "rate_limit", "retry_after")
    return [
        {name: row[name] for name in columns}
        for row in _get_rate_limit_decisions(folder)
        if not row["admitted"]
    ]


def gateway_decisions(folder: str) -> Iterator[dict]:
    registry = read_rows(folder, "domain_registry")
    allowed_domains = {
        entry["domain"] for entry in registry if entry["http_status"] == 200
    }
    for row in _get_rate_limit_decisions(folder):
        host_port = "".join(
            "".join((row["origin"] or "").split("http://")).split("https://")
        )
        domain = host_port.partition(":")[0].lower() if row["origin"] else None
        is_collect_path = row["path"].startswith("/collect")
        method = row["http_method"]
        is_json = (row["content_type"] or "").startswith("application/json")
        outcomes = {
            "rate_limited": not row["admitted"],
            "too_large": is_collect_path and too_large(row["content_length"]),
            "bad_content_type": is_collect_path and method == "POST" and not is_json,
            "preflight_allowed": method == "OPTIONS" and domain in allowed_domains,
            "preflight_denied": method == "OPTIONS",
            "forwarded": True,
        }
        yield {
            "access_id": row["access_id"],
            "decision": next(filter(outcomes.get, outcomes)),
            "origin_domain": domain,
            "origin_allowed": domain in allowed_domains,
        }


def _get_rate_limit_decisions(folder: str) -> Iterator[dict]:
    return simulate_rate_limiter(read_rows(folder, "access_log"))

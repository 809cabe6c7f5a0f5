"""Client IP address extraction and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring_index, when

from beaconlake.functions.text import is_full_match, null_if_empty, strip

# Stored in place of a missing or invalid address.
FALLBACK_IP = "127.0.0.1"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def _ipv6_pattern() -> str:
    """Build the IPv6 regex (RFC 3986, section 3.2.2), with one form per group count after ``::``."""
    group = "[0-9A-Fa-f]{1,4}"
    low_32_bits = f"(?:{group}:{group}|{_IPV4})"
    tails = ["", group] + [
        f"(?:{group}:){{{count}}}{low_32_bits}" for count in range(6)
    ]
    heads = [f"(?:(?:{group}:){{0,{count}}}{group})?" for count in range(6, -1, -1)] + [
        ""
    ]
    compressed_forms = [f"{head}::{tail}" for head, tail in zip(heads, tails)]
    return "|".join([f"(?:{group}:){{6}}{low_32_bits}", *compressed_forms])


def ip_version(address: Column) -> Column:
    """Return 4 or 6 for a valid IP address, else null. Ports and zone IDs are not accepted."""
    return when(is_full_match(address, _IPV4), 4).when(
        is_full_match(address, _ipv6_pattern()), 6
    )


def _first_hop(forwarded_for: Column) -> Column:
    return strip(substring_index(null_if_empty(forwarded_for), ",", 1))


def extract_client_ip(forwarded_for: Column, peer_ip: Column) -> Column:
    """Return the first ``X-Forwarded-For`` hop, or the peer IP if the header is missing or empty."""
    return coalesce(_first_hop(forwarded_for), peer_ip)


def valid_ip_or_fallback(address: Column) -> Column:
    """Return ``address`` unchanged if it is valid, else ``FALLBACK_IP``."""
    return when(ip_version(address).isNotNull(), address).otherwise(FALLBACK_IP)


def rate_limit_key(forwarded_for: Column, real_ip: Column, peer_ip: Column) -> Column:
    """Return the unvalidated client address used as the rate limit key."""
    return coalesce(_first_hop(forwarded_for), null_if_empty(real_ip), peer_ip)

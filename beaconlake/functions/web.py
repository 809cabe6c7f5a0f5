"""Column expressions for HTTP headers and URLs. All tolerate malformed input."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
)

from beaconlake.functions.numbers import null_as_false
from beaconlake.functions.text import extract_first_group, is_full_match, null_if_empty

# Request constraints of the collection endpoint.
MAX_REQUEST_BYTES = 1_048_576
JSON_CONTENT_TYPE = "application/json"
URL_SCHEMES = ("http://", "https://")


def declared_too_large(content_length: Column) -> Column:
    """Return whether ``Content-Length`` exceeds the limit; false if it is missing or malformed."""
    size = content_length.try_cast("double")
    return null_as_false(
        is_full_match(content_length, r"\d+") & (size > MAX_REQUEST_BYTES)
    )


def is_json_content_type(content_type: Column) -> Column:
    """Return whether ``Content-Type`` specifies JSON."""
    return null_as_false(content_type.startswith(JSON_CONTENT_TYPE))


def host_domain(host: Column) -> Column:
    """Return the ``Host`` header without its port, or an empty string if it is missing."""
    return substring_index(coalesce(host, lit("")), ":", 1)


def origin_domain(origin: Column) -> Column:
    """Return the lowercased ``Origin`` header without scheme or port; null if missing or empty."""
    domain = null_if_empty(origin)
    for scheme in URL_SCHEMES:
        domain = replace(domain, lit(scheme))
    return lower(substring_index(domain, ":", 1))


def query_parameter(url: Column, name: str) -> Column:
    """Return the first value of query parameter ``name``, undecoded; null if missing or empty."""
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    return extract_first_group(query, rf"(?:^|&){re.escape(name)}=([^&]*+)")

"""Supported file formats and the options needed to round-trip arbitrary text losslessly."""

from __future__ import annotations

import uuid

from beaconlake.functions.times import ISO_FORMAT

FILE_FORMATS = ("parquet", "json", "csv")

# RFC 4180 quoting, as in a PostgreSQL dump: null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_options(file_format: str) -> dict[str, str]:
    """Return the writer options for ``file_format``."""
    json_options = {"ignoreNullFields": "false", "timestampFormat": ISO_FORMAT}
    return {"json": json_options, "csv": _CSV_DIALECT}.get(file_format, {})


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for ``file_format``. A malformed record fails the read."""
    failfast_options = {"mode": "FAILFAST"}
    # The reader maps empty fields to nullValue, so use a sentinel that cannot match real data.
    csv_options = {
        **failfast_options,
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return {"json": failfast_options, "csv": csv_options}.get(file_format, {})

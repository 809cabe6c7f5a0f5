"""Column expressions for strings."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is missing or empty."""
    return null_if_empty(regexp_extract(text, pattern, 1))


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Return whether ``text`` starts with any of ``prefixes``."""
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes))


def name_based_uuid(*parts: Column) -> Column:
    """Derive a deterministic UUID from ``parts`` that is stable across task retries and reruns."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")


def salted_hash(value: Column, salt: Column) -> Column:
    """Return the hex SHA-256 of salt + value. A null salt counts as empty; a null value stays null."""
    return sha2(concat(coalesce(salt, lit("")), value), 256)


def folder_name(value: Column) -> Column:
    """Return a folder name that is unique to ``value`` and safe on every file system.

    Values that are already safe are unchanged. All others, including null and the empty string,
    get a name containing a tilde, so they cannot collide with a safe value.
    """
    slug = substring(regexp_replace(lower(value), "[^a-z0-9]+", "-"), 1, 40)
    return (
        when(value.isNull(), "~null")
        .when(is_full_match(value, "[a-z0-9][a-z0-9_.-]{0,99}"), value)
        .otherwise(concat(slug, lit("~"), substring(sha2(value, 256), 1, 32)))
    )

"""Numeric vertex ids for registry keys, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen '1' characters put in front of the digit string by the legacy scheme.
LEGACY_PAD = "1" * 18
LEGACY_DIGITS = 18


def node_id(namespace: str | Column, key: Column) -> Column:
    """Id of ``(namespace, key)``: the first 15 hex digits of md5('namespace:key') as an integer.

    Namespaces are ``company``, ``org``, ``person`` and ``rep``.  Sixty bits keep
    accidental collisions negligible while the value still fits a signed long.
    """
    ns = F.lit(namespace) if isinstance(namespace, str) else namespace
    digest = F.md5(F.concat(ns, F.lit(":"), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def legacy_node_id(key: Column) -> Column:
    """The original id scheme: each UTF-16 code unit as its decimal value, concatenated,
    padded in front with eighteen '1's, keeping the last 18 digits.  '123' gives
    111111111111495051.  Only the tail of a key matters, so collisions are common.
    """
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    digits = F.array_join(F.transform(units, lambda u: F.conv(u, 16, 10)), "")
    padded = F.concat(F.lit(LEGACY_PAD), digits)
    return F.substring(padded, -LEGACY_DIGITS, LEGACY_DIGITS).cast("long")


def registry_id(namespace: str, key: Column, scheme: str = "hash") -> Column:
    """Vertex id of a registry key under ``scheme``: ``hash`` (``node_id``) or ``legacy``,
    where a legal representative takes the legacy id of the company key followed by '1'."""
    if scheme == "hash":
        return node_id(namespace, key)
    if scheme == "legacy":
        return legacy_node_id(F.concat(key, F.lit("1")) if namespace == "rep" else key)
    raise ValueError("scheme must be 'hash' or 'legacy'")

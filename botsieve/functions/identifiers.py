"""Column expressions for the opaque string fields of a click: IDs, IP addresses and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    unhex,
    when,
)

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def deterministic_uuid(*parts: Column | str) -> Column:
    """Build a name-based (version 3) UUID. The same parts produce the same ID in every run."""
    digest = md5(concat_ws("/", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def ipv4_subnet(ip: Column) -> Column:
    """Return the /24 subnet of an IPv4 address, such as ``192.0.2.0/24``, or null if it is not valid IPv4."""
    return when(
        ip.rlike(_IPV4_PATTERN), concat(substring_index(ip, ".", 3), lit(".0/24"))
    )


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def text_digest(text: Column | str) -> Column:
    """Hash text to 16 bytes, to reduce shuffle size for URLs that are only compared for equality."""
    return substring(unhex(sha2(text, 256)), 1, 16)

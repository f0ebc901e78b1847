"""IP address text: IPv4 or IPv6, each with an optional prefix length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_H16 = "[0-9A-Fa-f]{1,4}"
_LS32 = rf"({_H16}:{_H16}|{_IPV4})"


def _ipv6_pattern() -> str:
    """RFC 3986 IPv6address grammar: eight groups, one '::' gap, optional IPv4 tail."""
    alts = [rf"({_H16}:){{6}}{_LS32}", rf"::({_H16}:){{5}}{_LS32}"]
    for before in range(0, 7):
        head = _H16 if before == 0 else rf"(({_H16}:){{0,{before}}}{_H16})"
        after = 4 - before
        if after >= 1:
            tail = rf"({_H16}:){{{after}}}{_LS32}" if after > 1 else rf"{_H16}:{_LS32}"
        elif after == 0:
            tail = _LS32
        elif after == -1:
            tail = _H16
        else:
            tail = ""
        alts.append(rf"({head})?::{tail}")
    return "(" + "|".join(alts) + ")"


_V4_PREFIX = r"(/(3[0-2]|[12][0-9]|[0-9]))?"
_V6_PREFIX = r"(/(12[0-8]|1[01][0-9]|[1-9][0-9]|[0-9]))?"
IPV4_PATTERN = rf"^{_IPV4}{_V4_PREFIX}\z"
IPV6_PATTERN = rf"^{_ipv6_pattern()}{_V6_PREFIX}\z"


def ip_family(text: Column) -> Column:
    """'ipv4', 'ipv6' or 'invalid'; null for null text. The text itself is kept as sent."""
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(text.rlike(IPV4_PATTERN), F.lit("ipv4"))
        .when(text.rlike(IPV6_PATTERN), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )

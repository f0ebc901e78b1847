"""UUID text to canonical lower-case 8-4-4-4-12 form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HYPHENATED = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
_PLAIN = "[0-9A-Fa-f]{32}"
# 32 hex digits, all hyphenated or none, optionally inside one pair of braces.
UUID_PATTERN = rf"^(\{{({_HYPHENATED}|{_PLAIN})\}}|{_HYPHENATED}|{_PLAIN})\z"


def is_uuid(text: Column) -> Column:
    return text.rlike(UUID_PATTERN)


def canonical_uuid(text: Column) -> Column:
    """Lower-case 8-4-4-4-12 form, or null when the text is no UUID."""
    digits = F.lower(F.regexp_replace(text, r"[{}-]", ""))
    canon = F.concat_ws(
        "-",
        F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.substring(digits, 13, 4),
        F.substring(digits, 17, 4), F.substring(digits, 21, 12),
    )
    return F.when(text.rlike(rf"^{_HYPHENATED}\z"), F.lower(text)).when(is_uuid(text), canon)

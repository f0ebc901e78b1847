"""Column expressions: JSON keys, UUIDs, instants, IP addresses, numbers, text limits, shares."""

from eventlake.functions.inet import ip_family
from eventlake.functions.numbers import to_amount, to_whole
from eventlake.functions.payload import payload_struct, is_object
from eventlake.functions.percent import share_percent
from eventlake.functions.render import to_payload
from eventlake.functions.text import fit_length, over_length
from eventlake.functions.times import parse_instant
from eventlake.functions.uuids import canonical_uuid

__all__ = [
    "canonical_uuid", "fit_length", "ip_family", "is_object", "over_length", "parse_instant",
    "payload_struct", "share_percent", "to_amount", "to_payload", "to_whole",
]

"""Column expressions shared by the loads, audits and reports."""

from vaultline.functions.text import VALID_EVENTS, clean_event, strip_unicode
from vaultline.functions.keys import hash_key

__all__ = [
    "VALID_EVENTS",
    "clean_event",
    "strip_unicode",
    "hash_key",
]

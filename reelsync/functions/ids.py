"""UUID key cleanup as column expressions.

Ids are compared as UUIDs: surrounding white space and case are noise, a pair
of enclosing braces is dropped, and both the bare 32-digit and the hyphenated
8-4-4-4-12 forms are accepted. Anything else is not a UUID and matches nothing.
Everything here is a built-in expression, so it stays inside whole-stage
codegen and runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = "[0-9a-fA-F]{32}"
_HYPHENATED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_BODY = f"(?:{_HEX32}|{_HYPHENATED})"
# A whole raw value that is a UUID: optional surrounding white space, and the
# bare or hyphenated digits either alone or inside one pair of braces.
UUID_PATTERN = rf"^\s*(?:{_BODY}|\{{{_BODY}\}})\s*\z"
_CANONICAL_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c) -> Column:
    """True when the value is a UUID in any accepted spelling; null for null."""
    return _col(c).rlike(UUID_PATTERN)


def uuid_bytes(c) -> Column:
    """The 16 bytes of a canonical UUID: less than half of its text to move, and in the same order."""
    return F.unhex(F.replace(_col(c), F.lit("-")))


def uuid_text(c) -> Column:
    """The canonical UUID of 16 bytes."""
    digits = F.lower(F.hex(_col(c)))
    return F.concat_ws("-", *[F.substring(digits, start, length)
                              for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def canonical_uuid(c) -> Column:
    """Lowercase hyphenated UUID, or null when the value is not a UUID.

    Values already in canonical form (the common case) pass through after one
    cheap match; others are validated once, reduced to their 32 hex digits and
    re-hyphenated.
    """
    c = _col(c)
    digits = F.lower(F.regexp_replace(c, "[^0-9a-fA-F]", ""))
    rebuilt = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return (F.when(c.rlike(_CANONICAL_PATTERN), c)
            .when(c.rlike(UUID_PATTERN), rebuilt))

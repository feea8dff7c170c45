"""Text normalisation used for matching and enumerations.

Stored text is free-form: enumerations arrive in several spellings and keys
such as plates or emails may differ only in case or trailing spaces. Three
forms are used throughout:

- ``norm``: trimmed on both sides and lower-cased, for enumerations and
  vehicle types ("trimmed, case-blind").
- ``key_norm``: right-trimmed and lower-cased, for plates, emails and slot
  numbers, which compare without case or trailing spaces.
- ``canonical``: the canonical spelling of an enumeration value, else null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def key_norm(c: Column | str) -> Column:
    return F.lower(F.rtrim(_col(c)))


def is_empty(c: Column | str) -> Column:
    """Null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def canonical(c: Column | str, values: Iterable[str]) -> Column:
    """Canonical spelling of ``c`` among ``values`` (trimmed, case-blind)."""
    n = norm(c)
    out = F.lit(None).cast("string")
    for v in reversed(list(values)):
        out = F.when(n == F.lit(v.lower()), F.lit(v)).otherwise(out)
    return out


def is_one_of(c: Column | str, values: Iterable[str]) -> Column:
    return norm(c).isin([v.lower() for v in values])


def contains_literal(haystack: Column | str, needle: str) -> Column:
    """Plain substring test, with no wildcard characters."""
    return F.instr(_col(haystack), F.lit(needle)) > 0


# Marks a password that was hashed before its request was stored.
SEALED = "sha256:"


def password_hash(c: Column | str) -> Column:
    """Unsalted upper-case SHA-256 of a plain or sealed password, null for a missing or empty one."""
    c = _col(c)
    sealed = c.rlike(f"^{SEALED}[0-9A-F]{{64}}$")
    return F.when(~is_empty(c), F.when(sealed, F.substring(c, len(SEALED) + 1, 64)).otherwise(F.upper(F.sha2(c, 256))))


def sealed_password(c: Column | str) -> Column:
    """The form in which a password may be written to storage: its hash behind a mark."""
    return F.concat(F.lit(SEALED), password_hash(c))

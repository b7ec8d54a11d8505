"""Text expressions: keys, e-mail domains, digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digest lengths by digest name.
DIGEST_LENGTHS = {"sha256": 64, "sha1": 40, "md5": 32}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalised_key(c: Column | str) -> Column:
    """Lower-cased text without surrounding white space (NULL stays NULL)."""
    return F.lower(strip_space(c))


def email_domain(c: Column | str) -> Column:
    """Domain of a cleaned address (trimmed, lower-cased) with exactly one '@'
    and text on both sides; NULL otherwise."""
    clean = normalised_key(c)
    return F.when(clean.rlike(r"^[^@]+@[^@]+\z"), F.substring_index(clean, "@", -1))


def is_hex_digest(c: Column | str, length: int) -> Column:
    """True when the text is exactly ``length`` hex characters."""
    return _col(c).rlike(f"^[0-9a-fA-F]{{{length}}}\\z")


def named_flags(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]),
        lambda x: x.isNotNull(),
    )

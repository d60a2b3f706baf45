"""Pseudonymising maskers for personal data, as Spark column expressions.

Each masker maps a string column to a string column, keeps NULL as NULL and runs inside
the JVM, so masking never needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace, so that no-break and other wide spaces also separate tokens.
WHITESPACE = r"(?U)\s+"
# Text that replaces every hidden phone token.
PHONE_MASK = "XXXXX"
# Suffix that follows the kept first letter of each name token.
NAME_MASK = "***"
# Hex digits of the SHA-256 digest kept for an email's local part.
EMAIL_HASH_CHARS = 12


def _tokens(col: Column) -> Column:
    """Whitespace-separated tokens, ignoring the empty ones."""
    return F.filter(F.split(col, WHITESPACE), lambda t: t != F.lit(""))


def mask_name(col: Column) -> Column:
    """``Ada  King`` becomes ``A*** K***``: first character of each token plus ``***``."""
    masked = F.array_join(
        F.transform(_tokens(col), lambda t: F.concat(F.substring(t, 1, 1), F.lit(NAME_MASK))),
        " ",
    )
    return F.when(col.isNotNull(), masked)


def mask_email(col: Column, salt: str = "") -> Column:
    """Replace the local part with the first 12 hex digits of its SHA-256 digest.

    The split is at the first ``@``; the domain is kept as it is. Without ``@`` the whole
    value is hashed and ``@`` appended. No case folding is applied, so the result is a
    stable pseudonym rather than an anonymisation; ``salt`` is prepended to the hashed
    text when given.
    """
    at = F.instr(col, "@")
    local = F.when(at > 0, F.substring_index(col, "@", 1)).otherwise(col)
    rest = F.when(at > 0, F.substr(col, at + 1)).otherwise(F.lit(""))
    hashed_text = F.concat(F.lit(salt), local) if salt else local
    digest = F.substring(F.sha2(hashed_text, 256), 1, EMAIL_HASH_CHARS)
    return F.when(col.isNotNull(), F.concat(digest, F.lit("@"), rest))


def mask_phone(col: Column) -> Column:
    """Keep the first token and replace each later one with ``XXXXX``.

    A single token becomes ``XXXXX`` and a blank value stays empty.
    """
    toks = _tokens(col)
    masked = F.array_join(
        F.transform(toks, lambda t, i: F.when(i == 0, t).otherwise(F.lit(PHONE_MASK))), " "
    )
    masked = F.when(F.size(toks) == 1, F.lit(PHONE_MASK)).otherwise(masked)
    return F.when(col.isNotNull(), masked)


# Masker for each personal-data tag a contract may carry.
MASKERS: dict[str, Callable[[Column], Column]] = {
    "name": mask_name,
    "email": mask_email,
    "phone": mask_phone,
}


def masker_for(pii_type: str | None, email_salt: str = "") -> Callable[[Column], Column]:
    """Look up the masker for a tag; an unknown tag is an error, never a silent pass."""
    if pii_type not in MASKERS:
        raise ValueError(f"no masker for personal-data type {pii_type!r}")
    if pii_type == "email":
        return lambda email: mask_email(email, email_salt)
    return MASKERS[pii_type]

"""Salted pseudonyms for shareable extracts.

A pseudonym is the first 24 lower-case hex digits of SHA-256 over the UTF-8 bytes
of ``salt + '|' + value``; Spark's ``sha2`` gives the same digits as Python's
``hashlib``.  Anyone holding the salt can enumerate short identifiers, so outputs
are pseudonymised, not anonymous, and the salt must never be written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.functions.text import col_of, strip_ws

PSEUDONYM_HEX_DIGITS = 24


def require_salt(salt: str | None) -> str:
    if salt is None or salt == "":
        raise ValueError("salt is missing or empty: a non-empty salt is required to pseudonymise")
    return salt


def salted_hash(value: Column | str, salt: str) -> Column:
    salt = require_salt(salt)
    digest = F.sha2(F.concat(F.lit(salt + "|"), col_of(value)), 256)
    return F.substring(digest, 1, PSEUDONYM_HEX_DIGITS)


def client_pseudonym(nombres: Column | str, apellidos: Column | str, documento: Column | str, salt: str) -> Column:
    """Hash of the stripped document when it is non-empty, else of
    ``nombres + ' ' + apellidos`` stripped at both ends (missing parts as empty)."""
    doc = strip_ws(documento)
    full_name = strip_ws(
        F.concat(F.coalesce(col_of(nombres), F.lit("")), F.lit(" "), F.coalesce(col_of(apellidos), F.lit("")))
    )
    key = F.when(F.coalesce(doc, F.lit("")) != "", doc).otherwise(full_name)
    return salted_hash(key, salt)


def unit_pseudonym(codigo_proforma: Column | str, salt: str) -> Column:
    """Hash of the contract code as stored (not stripped); NULL hashes as empty."""
    return salted_hash(F.coalesce(col_of(codigo_proforma), F.lit("")), salt)

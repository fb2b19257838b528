"""Deterministic identifiers: global ids and surrogate keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from conformant.functions.text import strip_text

# Namespace of the name-based (version 5) UUIDs behind global ids.
GLOBAL_ID_NAMESPACE = uuid.UUID("00000000-0000-0000-0000-000000000001")
GLOBAL_ID_WIDTH = 12


def global_id(source_id: Column | str, source: Column | str, width: int = GLOBAL_ID_WIDTH) -> Column:
    """First ``width`` hex digits of the UUIDv5 of ``'<SOURCE>:<id>'``.

    A UUIDv5 is SHA-1 over the namespace bytes followed by the UTF-8 name, so
    its leading 12 hex digits equal those of the SHA-1 digest; the expression
    stays native. Ids are cast to ``long`` first, so ``007`` and ``7`` agree;
    a null id gives null. Beyond 12 digits the value is a SHA-1 prefix.
    """
    sid = F.col(source_id) if isinstance(source_id, str) else source_id
    src = F.lit(source) if isinstance(source, str) else source
    name = F.concat(F.upper(strip_text(src)), F.lit(":"), sid.try_cast("long").cast("string"))
    digest = F.sha1(F.concat(F.unhex(F.lit(GLOBAL_ID_NAMESPACE.hex)), F.encode(name, "UTF-8")))
    return F.substring(digest, 1, width)


def surrogate_key(col: Column | str) -> Column:
    """Signed 64-bit XXH64 (seed 42) of the key text's UTF-8 bytes; null gives 42."""
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(c.cast("string"))


def composite_key(*cols: Column | str) -> Column:
    """Join parts with '|', skipping nulls (all null gives the empty string)."""
    return F.concat_ws("|", *[F.col(c) if isinstance(c, str) else c for c in cols])

"""UTF-8 decoding of message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lead byte of a truncated three- or four-byte UTF-8 sequence.
_TRUNCATED_SEQUENCE_LEAD = (
    r"[\xE0-\xEF](?![\x80-\xBF]{2})|[\xF0-\xF4](?![\x80-\xBF]{3})"
)
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def decode_utf8(col_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing each invalid byte with U+FFFD.

    By default Spark emits a single U+FFFD for a whole truncated sequence, hiding how many bytes the
    producer wrote. Overwriting the lead byte with 0xFF forces one replacement character per byte.
    """
    text = F.col(col_name).cast("string")
    masked = F.regexp_replace(
        F.decode(col_name, _SINGLE_BYTE_ENCODING), _TRUNCATED_SEQUENCE_LEAD, "\xff"
    )
    repaired = F.make_valid_utf8(F.encode(masked, _SINGLE_BYTE_ENCODING).cast("string"))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)

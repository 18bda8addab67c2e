r"""Expressions for decoding message payloads and routing messages by key.

Legacy producers serialized their JSON as a Python bytes literal, so the topic contains both plain
payloads and wrapped ones: `b'[{"id": ...}]'`, with every `\` and `'` inside escaped again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_KEY = "market_data"
DETAIL_KEY_SUFFIX = "_data"


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def is_wrapped(text: Column) -> Column:
    """Check whether the text has the form `b'...'`. Return null for null input."""
    return text.startswith("b'") & text.endswith("'") & (F.octet_length(text) >= 3)


def strip_wrapper(text: Column) -> Column:
    """Strip the wrapper's prefix and suffix without unescaping, matching the lossy behaviour of legacy loaders."""
    return F.regexp_replace(text, r"\Ab'|'\z", "")


def unwrap_payload(text: Column) -> Column:
    """Remove the `b'...'` wrapper and unescape its contents. Other text is returned unchanged."""
    # Slicing bytes avoids two scans over the characters. Unescaping quotes before backslashes
    # halves every run of backslashes, just as a single left-to-right pass would.
    inner = F.substring(text.cast("binary"), F.lit(3), F.octet_length(text) - 3).cast(
        "string"
    )
    unescaped = F.replace(
        F.replace(inner, F.lit("\\'"), F.lit("'")), F.lit("\\\\"), F.lit("\\")
    )
    return F.when(
        is_wrapped(text), F.when(text.contains("\\"), unescaped).otherwise(inner)
    ).otherwise(text)


def message_payload() -> Column:
    """Return the unwrapped text of `msg_value`, or null if it is null or not valid UTF-8."""
    # Unwrapping only removes ASCII bytes, so a single validation afterwards is enough.
    return F.try_validate_utf8(unwrap_payload(F.col("msg_value").cast("string")))


def has_snapshot_key() -> Column:
    """Check whether `msg_key` is the snapshot key, comparing bytes to allow predicate pushdown."""
    return F.col("msg_key") == F.lit(SNAPSHOT_KEY).cast("binary")


def has_detail_key() -> Column:
    """Check whether `msg_key` has the form `<asset id>_data` and is not the snapshot key."""
    return ~has_snapshot_key() & decode_utf8(F.col("msg_key")).endswith(
        DETAIL_KEY_SUFFIX
    )


def asset_id_from_detail_key() -> Column:
    """Extract the asset id from a detail key. Return null for other keys or if the id is empty."""
    key = F.col("msg_key").cast("string")
    asset_id = F.left(key, F.length(key) - len(DETAIL_KEY_SUFFIX))
    return F.when(has_detail_key() & (key != DETAIL_KEY_SUFFIX), asset_id)

"""Column expressions for extraction, loading and export."""

from autotrail.functions.text import (
    absolute_url,
    clean_badges,
    clean_text,
    falsy_to_null,
    join_title,
    keyword_flag,
    leading_int,
    listing_id,
    remove_first,
)
from autotrail.functions.time import (
    batch_name,
    batch_timestamp,
    epoch_to_iso,
    iso_to_timestamp,
    timestamp_to_iso,
)

__all__ = [
    "absolute_url", "batch_name", "batch_timestamp", "clean_badges", "clean_text",
    "epoch_to_iso", "falsy_to_null", "iso_to_timestamp", "join_title", "keyword_flag",
    "leading_int", "listing_id", "remove_first", "timestamp_to_iso",
]

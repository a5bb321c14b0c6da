"""Column-level building blocks: exact money, text cleaning, key metadata and hashing."""

from shopsnap.functions.exact import diff2, exact_sum, mean2, money, pct_change2, ratio2, round2, sum2, times2
from shopsnap.functions.hashing import record_hash
from shopsnap.functions.paths import (
    date_literal,
    path_domain,
    path_ingestion_millis,
    path_ingestion_ts,
    path_snapshot_date,
    ts_literal,
    with_path_metadata,
)
from shopsnap.functions.text import (
    as_int,
    cart_date,
    email_is_valid,
    full_name,
    price_band,
    title_words,
    trim_spaces,
    year_month,
    zip_region,
)

__all__ = [
    "as_int", "cart_date", "date_literal", "diff2", "email_is_valid", "exact_sum", "full_name",
    "mean2", "money", "path_domain", "path_ingestion_millis", "path_ingestion_ts",
    "path_snapshot_date", "pct_change2", "price_band", "ratio2", "record_hash", "round2", "sum2",
    "times2", "title_words", "trim_spaces", "ts_literal", "with_path_metadata", "year_month",
    "zip_region",
]

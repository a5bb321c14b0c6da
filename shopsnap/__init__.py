"""Snapshot analytics for nested JSON shop feeds, built on Spark DataFrames.

Raw API responses (products, users, carts) are landed as JSON objects, loaded
insert-only into Bronze with lineage and a content hash, cleaned and
deduplicated into typed Silver tables, and rebuilt into a Gold star schema with
monthly marts.  Every step is a DataFrame transform; I/O happens only at the
layer boundaries.
"""

from shopsnap.schemas import DOMAINS, domain_spec

__all__ = ["DOMAINS", "domain_spec"]

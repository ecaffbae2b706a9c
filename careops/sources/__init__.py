"""Readers for the raw feeds and catalogs, and report export/read-back."""

from careops.sources.feeds import FEED_SCHEMAS, CATALOG_SCHEMAS, Feeds, read_feeds, read_raw_csv, read_requests

__all__ = ["FEED_SCHEMAS", "CATALOG_SCHEMAS", "Feeds", "read_feeds", "read_raw_csv", "read_requests"]

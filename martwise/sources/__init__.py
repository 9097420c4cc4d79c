"""Readers for the master deliveries and the transaction feed."""

from martwise.sources.tables import (
    customer_lines, feed_lines, product_lines, read_customer_master_csv,
    read_feed_csv, read_product_master_csv, read_raw, read_raw_stream,
)

__all__ = [
    "customer_lines", "feed_lines", "product_lines", "read_customer_master_csv",
    "read_feed_csv", "read_product_master_csv", "read_raw", "read_raw_stream",
]

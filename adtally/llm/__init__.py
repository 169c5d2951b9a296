"""Operators for preparing text corpora: search, scoring, deduplication, mixing, sharding."""

"""Operators for preparing text corpora: search, deduplication, filtering, tokenizing and packing."""

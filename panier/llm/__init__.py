"""Operators for preparing training data: filters, deduplication, search, extraction and tokens."""

"""Operators for preparing language-model training data: deduplication, token
counts, secret scans, similarity search, packing, mixing, chat formatting and
quality scoring. Nothing else in the library imports this subpackage."""

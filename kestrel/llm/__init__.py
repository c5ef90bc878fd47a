"""Operators for preparing language-model training data: filtering, redaction, deduplication, packing."""

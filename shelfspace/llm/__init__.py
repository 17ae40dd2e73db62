"""Operators for preparing language-model training data: filtering, deduplication, search and token output."""

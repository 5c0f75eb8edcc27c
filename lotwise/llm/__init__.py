"""Corpus preparation for language model training: filtering, deduplication, search, mixing and tokenization.

Nothing else in lotwise depends on this package.
"""

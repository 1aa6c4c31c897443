"""Corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Nothing else in the library depends on this package.
"""

"""Corpus preparation for language-model training: cleaning, deduplication, mixing, tokenization and search."""

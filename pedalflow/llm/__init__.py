"""Preparing text corpora for language-model training: identification, deduplication, mixing, packing, search."""

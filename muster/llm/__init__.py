"""Preparing text corpora for language-model training: near-duplicates, quality, licences, mixing, packing."""

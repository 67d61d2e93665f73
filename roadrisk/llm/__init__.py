"""Preparing text corpora for language-model training: near duplicates, packing, search, licences, privacy, quality."""

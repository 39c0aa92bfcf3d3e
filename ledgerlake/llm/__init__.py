"""Preparing text corpora for language-model training: deduplication,
decontamination, quality scoring, privacy, formatting, packing and search."""

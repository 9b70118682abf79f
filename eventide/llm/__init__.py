"""Operators for preparing text corpora: deduplication, decontamination, scoring, tokens."""

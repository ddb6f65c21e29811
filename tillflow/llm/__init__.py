"""Operators for preparing large text corpora: dedup, filtering, encoding, packing and search."""

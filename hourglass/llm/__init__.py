"""Operators for preparing text corpora: quality, deduplication, decontamination, packing, archives and search."""

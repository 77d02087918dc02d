"""Operators for preparing text corpora: filtering, de-duplication, tokens and packing."""

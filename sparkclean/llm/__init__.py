"""Operators that turn a raw text corpus into training data: filters, duplicates, mixes, shards, token counts."""

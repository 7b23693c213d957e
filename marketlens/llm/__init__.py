"""Preparation of language-model training data: filtering, deduplication, tokenising, packing and archiving of text."""

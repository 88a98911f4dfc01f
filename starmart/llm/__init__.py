"""Preparing text corpora for training language models: cleaning, deduplicating, mixing, packing and archiving."""

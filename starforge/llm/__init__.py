"""Prepare text corpora for training language models: filter, deduplicate, score and pack."""

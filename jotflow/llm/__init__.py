"""Prepare a text corpus for training language models: filter, deduplicate, scrub, tokenize and pack it."""

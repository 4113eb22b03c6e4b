"""Preparing text for training language models: archives, filters, near-duplicates, tokens.

Nothing else in the library imports this subpackage.
"""

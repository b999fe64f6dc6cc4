"""Prepare language model training data from a raw text corpus.

This package depends on the rest of the library, but not the other way around.
"""

"""Operators that prepare very large text corpora for training language models."""

"""Operators that clean, filter and mix text corpora for training language models."""

"""Operators that prepare text documents for the training of language models."""

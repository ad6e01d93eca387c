"""Operators that prepare text documents for training language models."""

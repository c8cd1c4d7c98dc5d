"""Operators that clean, score, count and pack text for training language models."""

"""Preparation of training text: language, quality, duplicates, leaks, counts and mixtures."""

"""Operators that turn crawled pages and texts into language-model training data."""

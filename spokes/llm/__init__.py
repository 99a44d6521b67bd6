"""Operators that turn crawled pages and raw texts into language-model training data."""

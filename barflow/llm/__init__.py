"""Operators that turn crawled documents and web pages into language-model training data."""

"""Operators for preparing text corpora: tokens, language, duplicates, leaks and secrets."""

"""Operators that turn web pages and documents into LLM training data. See README.md in this package."""

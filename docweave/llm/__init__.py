"""Operators that prepare training data for language models from tables of documents and pages."""

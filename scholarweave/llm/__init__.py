"""Operators that turn raw documents into training data for language models.

The rest of the library does not depend on this package.
"""

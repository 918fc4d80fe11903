"""Operators that turn web pages, documents and chats into training data for language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string.
- Operators that add columns overwrite input columns with the same names and preserve all others.
- Empty input produces an empty DataFrame with the normal output schema.
"""

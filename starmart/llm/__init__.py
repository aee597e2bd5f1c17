"""LLM training data preparation: filtering, near-duplicate removal, tokenization and archives.

Each module provides one DataFrame operator, and ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

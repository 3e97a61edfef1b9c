"""Operators that turn raw documents, pages, chats and embeddings into training data for language models.

This package builds on the library's shared helpers. Nothing else in the library depends on it.
"""

"""Operators that prepare text corpora, embeddings, pages and chats for model training.

Each module holds one operator with its own general interface; ``queries`` holds the
thin reports built on them.
"""

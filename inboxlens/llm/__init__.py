"""Operators that prepare documents, pages, vectors and chats for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole tables of a
data folder.  Nothing outside this subpackage imports it.
"""

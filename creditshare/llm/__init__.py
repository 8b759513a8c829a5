"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents (an id, a text and
any other columns); ``jobs`` applies them to the documents of a tables folder.
"""

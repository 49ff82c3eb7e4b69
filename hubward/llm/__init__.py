"""Text preprocessing for language-model training: cleaning, deduplication, scoring and layout.

A *document table* has an integer ID column and a text column, by default ``doc_id`` and ``text``.
IDs may be null or duplicated, and null text is treated as empty unless an operator documents
otherwise. Nothing outside this package imports it.
"""

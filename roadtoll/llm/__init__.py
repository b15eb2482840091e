"""Text preprocessing for language model training: archives, filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. IDs may be null or
duplicated, and null text is treated as an empty string.
"""

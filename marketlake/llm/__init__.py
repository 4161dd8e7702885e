"""Text preprocessing for language model training: auditing, filtering, deduplication and packing.

Document tables require an integer ``doc_id`` and a ``text`` column. Extra columns are allowed.
"""

"""Corpus preprocessing for language model training: filtering, deduplication, scanning, formatting and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently, as described in
``traitmill.llm.tables.documents``. Nothing else in the library depends on this package.
"""

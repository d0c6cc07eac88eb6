"""Preparation of text corpora for language models: tokens, duplicates, quality, privacy and packing.

Every operator takes a ``documents`` frame (``doc_id``, ``text`` and any further columns) and
returns a frame. Nothing else in the library depends on this package.
"""

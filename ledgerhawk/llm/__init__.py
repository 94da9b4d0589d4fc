"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack, encode.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read
only their documented columns, so other column names cannot conflict, and empty input produces
empty output. Each operator's docstring describes how it handles nulls and duplicate rows.
"""

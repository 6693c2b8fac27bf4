"""Prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators share these rules:

- Null text is treated as an empty string, and an empty table produces an empty result.
- Text is never truncated, regardless of length.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

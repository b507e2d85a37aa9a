"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ...) or conversations.
"""

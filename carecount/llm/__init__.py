"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source`` and any further columns) and the job that applies it to
``documents`` in a folder of Parquet tables. Operators pick the columns they
need, so further columns never clash with their own.
"""

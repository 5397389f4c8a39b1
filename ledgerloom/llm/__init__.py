"""Preparation of text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id, text, lang,
source, n_chars``) or a ``pages`` table (``page_id, url, html``): a general
function that takes and returns DataFrames, and a job ``(spark, folder)`` that
applies it to a folder's whole table. Nothing outside this package imports it.
"""

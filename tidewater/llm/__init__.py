"""Preparation of text corpora for training language models.

Each module holds one operator as a function over a DataFrame of documents, and a job of
``(spark, data_dir)`` that applies it to the ``documents`` table with production settings.
"""

"""Preparation of text corpora for training language models.

Every module holds one operation on a corpus table and a ``*_job(spark, root)``
function that applies it to a stored data folder. Nothing else in the package
imports this one.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and the job that
applies it to a stored table, ``job(spark, data_dir) -> DataFrame``.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns one. Python that runs on executors
works on Arrow batches; Spark does the partitioning, joins and shuffles.
"""

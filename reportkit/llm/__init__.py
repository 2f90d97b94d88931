"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames and returns DataFrames,
and keeps the work inside Spark tasks.  Intermediate tables go to the shared
folder that the cluster names in ``spark.checkpoint.dir``.
"""

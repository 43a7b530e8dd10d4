"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its production query. The heavy work is
partitioned and shuffled by Spark; inside a task the texts of an Arrow batch
are handled as flat numpy arrays (see ``text``), never row by row.
"""

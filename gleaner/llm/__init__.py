"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator, ``DataFrame -> DataFrame``, and at its end
the job that applies the operator to a whole table of a data folder.
Nothing else in the library imports this subpackage.
"""

"""Operators that turn a corpus of documents into training data for language models.

Each operator takes DataFrames and returns a DataFrame. Documents have an integer `doc_id` and a
`text` column. Unless documented otherwise, all input rows and columns are preserved, and an output
column replaces an input column of the same name. Each task holds a few megabytes of text in memory
at a time, or a single document if that is larger.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

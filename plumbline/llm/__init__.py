"""Corpus preparation for language-model training: filter, deduplicate, mix, tokenise and pack.

Documents are rows with an integer `doc_id` and a string `text`. Nothing else in the library imports
this package. Its code is pickled by value with each task, so executors need the third-party
libraries but not this package. For the same reason, only plain containers and arrays are broadcast.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace
throughout, and a null text has no words. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import lakemart

# Pickle helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(lakemart)

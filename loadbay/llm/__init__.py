"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, empty input produces empty output, and other columns pass through unchanged,
except that a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

from loadbay import errors

# Pickle task code by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)

"""LLM training data preparation: archiving, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Both are nullable, ids need not be
unique, and extra columns are allowed. A task holds about 10,000 documents or 64 MB in memory at a time, plus overhead
proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` (some also need ``lang`` or ``source``).
Additional columns may have any name: reports ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

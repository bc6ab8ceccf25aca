"""Prepare a text corpus for training: filter, deduplicate, redact, tokenise, shard and pack it.

The operators take a DataFrame with ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``. Other
columns are ignored or passed through, regardless of name. Null text is treated as empty, and an
empty input produces an empty result. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

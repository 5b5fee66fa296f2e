"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix and tokenize.

Operators read ``doc_id`` and ``text`` (or their documented input columns) and ignore all others. Those
that filter or repeat rows preserve every input column, regardless of its name. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Intermediate results are
materialized as tables under ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

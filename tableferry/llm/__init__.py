"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame with an id and a text column (``doc_id`` and ``text`` by default)
and returns the id along with its result columns. Unless documented otherwise:

- The output has one row per input row, so empty input produces empty output.
- Ids can be of any comparable type and may be null or duplicated. They never affect a score.
- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated. A task processes a few megabytes of text at a time, or the longest text
  if that is larger.
- Other columns are neither read nor returned, so their names and nulls do not matter.

Intermediate tables are written to new directories under ``spark.checkpoint.dir``, so they survive
executor loss. Tables that a result still depends on are not cleaned up.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless its docstring says otherwise,
an operator handles edge cases as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- Only the operator's documented columns are read, so other columns may have any name.
- Every input row produces one output row, including duplicates and rows with a null id. Results include
  ``text_hash`` alongside ``doc_id`` to distinguish different texts that share an id.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

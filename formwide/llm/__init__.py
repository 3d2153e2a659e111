"""Prepare a text corpus for language model training: deduplicate, filter, score, scan and mix documents.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows the same contract:

- It returns one row per input row, with all input columns. Output columns overwrite input columns of the same name.
- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Where the smallest ID takes precedence, null IDs sort last and rows with the same ID tie.
- Duplicate rows (same ID and text) get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

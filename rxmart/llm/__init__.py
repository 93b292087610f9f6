"""Operators that prepare a text corpus for training a language model.

Documents are rows with a `doc_id` and a `text`; `whitening` takes rows with a vector. Unless
documented otherwise, each operator returns every input row with its output columns added, and:

- Null text is treated as empty. Nulls in other columns, including the id, are passed through.
- Text is never truncated, regardless of length.
- Duplicate rows are preserved, and empty input gives an empty result with the same columns.
- An input column with the same name as an output column is overwritten. All others are kept.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

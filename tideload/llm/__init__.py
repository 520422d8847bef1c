"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They return one row
per input row: the input columns followed by the result columns, which replace any existing columns with
the same names. Null text is treated as empty, empty input produces empty output, and texts are never
truncated. A task holds a few megabytes of text in memory at a time, or a single text if that is larger.

Operators that compare documents identify them by `doc_id`. Rows with the same id and text are treated as one
document and get the same result. Rows with a null id, or with an id shared by different texts, are excluded from
comparison and are therefore never removed.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

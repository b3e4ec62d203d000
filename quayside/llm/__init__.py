"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* reports return one row per input row, including duplicates and null IDs, and no rows for empty input;
* other columns are ignored by reports and passed through unchanged by filters, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

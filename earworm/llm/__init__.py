"""Corpus preparation for language-model training: filtering, deduplication, redaction, tokenization and packing.

The operators take DataFrames with a `text` column, plus a `doc_id` column if they compare or join rows.
Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and null ids, and empty input gives empty output;
- other columns pass through, except that a result column overwrites an input column of the same name.

Task code is pickled by value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

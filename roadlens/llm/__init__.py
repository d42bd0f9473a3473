"""Corpus preparation for LLM training: scoring, filtering, deduplication, mixing and tokenization.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Throughout the package, a word
is a run of characters other than space and U+0009 to U+000D, and null text is treated as empty.

Operators never truncate text and return no rows for empty input. Columns that an operator does not
document are ignored or passed through unchanged, even if it uses the same names internally.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

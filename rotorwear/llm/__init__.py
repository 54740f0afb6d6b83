"""Text corpus preprocessing for language model training.

* Deduplication: ``exact_dedup``, ``near_dedup``, ``line_dedup``, ``substring_dedup`` and ``suffix_dedup``.
* Quality filtering: ``quality_rules``, ``quality_classifier`` and the language model in ``katz``.
* Resampling and tokenization: ``mixing`` and ``bpe``.
* ``queries``: runs each operator on the tables in a data directory.

Operators take documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as empty. Words are delimited by ASCII whitespace.
* Other columns are never read, regardless of name. Functions that return documents pass them through unchanged.
* Text can be any length that fits in a Spark row. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn raw text into training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` and return its rows with result columns
appended. Unless an operator documents otherwise:

- null text is treated as empty, and a null or duplicate ``doc_id`` passes through like any other;
- duplicate rows are preserved and get identical results;
- other columns pass through, unless replaced by a result column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

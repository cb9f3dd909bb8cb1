"""Prepare a corpus for language model training: filter, deduplicate, tokenize, pack and store.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and share these rules:

- Null text is treated as empty, and a null id is treated like any other id.
- Ids need not be unique. Every input row is processed, including duplicates.
- Other columns are never read, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Executor-side code is pickled by value and shipped with each task, so executors need only its
third-party dependencies. For this to work, that code must not reference the rest of ``funnelmart``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

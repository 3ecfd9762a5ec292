"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, mix, shard and encode.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as an empty string, extra
columns are ignored, and empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import tiercast

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tiercast)

"""Preparation of text corpora for language-model training, on Spark.

One module per operation, each taking and returning DataFrames:

* ``sparse_suffixes``  -- repeated passages found by sorting sampled suffixes
* ``passages``         -- removal of word windows that occur anywhere else
* ``near_duplicates``  -- groups of documents with nearly the same word shingles
* ``quality``          -- text statistics and a likelihood-ratio quality filter
* ``personal_data``    -- spans of personal data, and their redaction
* ``toxicity``         -- toxicity scores from compression lengths
* ``fingerprints``     -- offset-independent document fingerprints
* ``packing``          -- documents packed into training sequences of several lengths
* ``warc``             -- a Spark data source that reads and writes web archives
* ``byte_bpe``         -- byte-level BPE encoding and decoding

``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with their code, so workers need the libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language-model training: filtering, dedup, scoring and packing.

Each module implements complete jobs: DataFrame transformations, followed by the queries that apply
them to a directory of Parquet tables. See ``corpus`` for how they handle nulls, ties, duplicate
rows and extra columns. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import sessionflow

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sessionflow)

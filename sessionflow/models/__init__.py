"""Models for behaviour clustering and next-category prediction.

Spark partitions and shuffles the rows, NumPy does the linear algebra on Arrow batches inside the
tasks, and only model parameters are collected to the driver.
"""

from pyspark import cloudpickle

import sessionflow

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sessionflow)

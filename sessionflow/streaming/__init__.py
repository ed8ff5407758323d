"""Incremental jobs that update stored tables from streaming or batch input.

Job state lives in Spark's state store, and the size of each key's value is bounded by calendar
time. Rows may arrive days late and must all be processed, so there is no watermark and state is
never evicted; ``create_session`` therefore keeps it on disk, in RocksDB. Each micro-batch writes
the complete new values of the keys it changed, so batch writes are idempotent.
"""

from pyspark import cloudpickle

import sessionflow

# Pickle the few task-side functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sessionflow)

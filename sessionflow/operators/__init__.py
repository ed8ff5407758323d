"""DataFrame transformations.

Unless documented otherwise, ``visits`` must have ``event_id``, a parsed ``ts`` and the key
columns, and ``samples`` must have ``sample_id``, a parsed ``ts`` and the key columns. Input rows
are not deduplicated.
"""

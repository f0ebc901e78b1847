"""Spark-native analytics for web event logs.

Raw JSON events land in an append-only bronze table; an incremental, exactly-once
load turns them into a typed, month-partitioned silver table; reports count
events by type, user and time, in batch and as live streaming results.
"""

__version__ = "0.1.0"

"""Job entry points: functions of ``(spark, data_dir)`` that read a folder of retail tables.

Queries that write data use a new folder on the cluster's shared storage, which exists for the
lifetime of the application. Most queries have an equivalent reference implementation in an
adjacent ``.sql`` file; the tests compare the two.
"""

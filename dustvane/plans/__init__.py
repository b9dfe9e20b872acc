"""Ready-made queries: functions of a session and the folder that holds the network's tables.

A plan only wires tables to the library's operators and jobs. One that writes does so in shared
scratch space and returns what it wrote. Where SQL can state a plan's result, ``sql/`` holds that
statement, in DuckDB's dialect, as an independent check.
"""

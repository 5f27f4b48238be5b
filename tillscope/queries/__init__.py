"""Ready-made analyses, each a function of a session and a `Dataset` folder.

They fix the dates and settings of the standard reporting cycle and return finished figures as
doubles. Those that run a job do so in scratch space and return what it wrote, which makes them a
safe way to try a job on real tables.

Beside each module lies `<module>_sql.py`, which states the same results in plain DuckDB SQL for the
tests to compare with.
"""

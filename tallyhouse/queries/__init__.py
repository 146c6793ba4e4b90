"""Every job and report as a function of a session and a data folder that returns a DataFrame.

The data folder holds the tables of ``tallyhouse.sources.tables`` and is only read. A query that has to write does
so in a warehouse of its own in the shared folder, and its result is read back from there.

``sql/`` states the result of each exact query once more as plain DuckDB SQL. The tests compare the two.
"""

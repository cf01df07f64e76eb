"""Ready-made jobs, one package per subject.

A job takes a session and the `source` folder of its tables, and returns its main result. One that
also writes tables puts them under `output`, or under a new folder in the shared folder by default.
Each package's `sql` module restates results in DuckDB SQL, for the tests to compare with.
"""

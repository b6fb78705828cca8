"""Ready-made queries over a folder of the standard input tables (see `barflow.sources.tables`).

Each is a function of a session and that folder. Those that run a job give it fresh locations in the shared checkpoint
folder and return what it wrote. Where SQL can state a result, a file of the query's name beside it does, for DuckDB.
"""

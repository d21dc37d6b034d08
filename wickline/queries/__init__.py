"""Every job and operator with its standard settings, as a function of a session and a table folder.

The folder holds the input tables of :data:`wickline.schemas.TABLE_SCHEMAS` as ``name.parquet``.
Jobs that write do so in a scratch folder that lasts as long as the application. Beside each module,
``*_sql`` states the same results in plain single-machine SQL (DuckDB), which the tests compare with.
"""

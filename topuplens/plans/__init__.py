"""Jobs built from the operators.

- ``tables``: batch reports over a folder of Parquet tables.
- ``fact_tables``: decode once into day-partitioned fact tables.
- ``outputs``: jobs that store reports (hashes, relational tables, text, topic).
- ``city_day``: the daily failed-request ranking job.
- ``streams``: the stream jobs, including the production report stream.
- ``reference_sql``: DuckDB SQL stating what the reports return, for tests.
"""

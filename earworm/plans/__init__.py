"""Batch job definitions.

Each job is a function that takes a Spark session and a `SettingsSource` and returns a DataFrame. The
source is either a `Settings` object or a directory of input tables to read with the default settings.

Each `<module>_sql` contains DuckDB reference queries for the exact results of `<module>` with the default settings.
"""

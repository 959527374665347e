"""Ready-made jobs.  Each takes a ``SparkSession`` and the folder holding the
tables (``deck_lines.parquet``, ``deck_pages.parquet``, ``sheet_rows.parquet``,
``id_registry.parquet``, ``id_requests.parquet``) and returns a DataFrame.
Jobs that persist results write under ``decklens.workspace.run_folder``."""

"""Reading and writing form tables: declared schemas, landing, bundles, workbook ingest."""

"""Readers for the exports: Parquet tables, parsed sheets and raw XLSX workbooks."""

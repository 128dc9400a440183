"""Readers and writers: declared-schema table scans, CSV folders, workbook cells and
committed partitioned tables."""

from seatcast.sources.tables import TABLE_SCHEMAS, read_by_extension, read_csv_folder, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_by_extension", "read_csv_folder", "read_table", "table_path"]

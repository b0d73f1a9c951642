"""I/O for Parquet tables, YAML catalogs, XLSX workbooks, downloads and keyed stores."""

SELECT unnest(['parquet', 'orc', 'csv', 'json']) AS file_format, * FROM postings

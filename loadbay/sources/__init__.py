"""Data sources and sinks: text files, schema files, tables and serving stores."""

"""Data I/O: schema definitions, input files, warehouse tables and delimited records."""

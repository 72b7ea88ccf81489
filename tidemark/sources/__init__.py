"""Data I/O: explicit schemas, input tables, landing directories, stored tables and exports."""

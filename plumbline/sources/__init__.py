"""I/O for input tables, CSV files, lakehouse layers and the shared working directory."""

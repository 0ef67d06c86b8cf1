"""Reading the raw marketplace tables and writing job outputs."""

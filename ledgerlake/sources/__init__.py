"""Reading delivered tables and extract files; writing marts and files."""

"""Reading and writing the registry's tables and files."""

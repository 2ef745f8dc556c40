"""Jobs over stored tables: each reads the project tables from a folder and returns or writes results."""

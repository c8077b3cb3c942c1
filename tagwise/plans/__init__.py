"""Jobs: each reads the input tables from a folder and runs one operator chain."""

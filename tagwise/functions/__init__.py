"""Column expressions shared by the operators: text, hashing and rendering."""

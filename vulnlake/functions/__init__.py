"""Column expressions shared by the operators: parsing, nested access, scoring, ids."""

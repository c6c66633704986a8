"""Column expressions shared by the operators: units, times, text and ordering."""

"""Column expressions shared by the operators: field splitting, validation, report formats."""

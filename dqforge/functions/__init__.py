"""Column expressions shared by the operators: value rendering and rule predicates."""

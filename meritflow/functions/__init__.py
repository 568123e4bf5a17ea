"""Column expressions made of built-in functions. They take column names or SQL expressions."""

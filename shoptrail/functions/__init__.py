"""Column expressions shared by the operators.

These helpers take column names or SQL expressions and use only Spark's built-in functions, so they
are evaluated entirely in the JVM.
"""

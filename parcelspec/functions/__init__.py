"""Column expressions built from Spark's built-in functions. None of them raises on invalid input.

They take column names or SQL expressions and pass each expression to Spark as a single SQL string,
because building it operator by operator costs one JVM call per node.
"""

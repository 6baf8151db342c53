"""Column expressions for weeks, curves and serialized lists.

These helpers take column names and build SQL expression strings. A SQL string reaches the JVM in one
Py4J call, whereas building the same expression with Column operators takes hundreds.
"""

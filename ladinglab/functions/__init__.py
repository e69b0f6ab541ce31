"""Spark SQL expression builders for row-level rules and aggregate measures.

Each function takes SQL expression strings, usually column names, and returns a SQL string, so the
same definition works in `selectExpr`, `where`, `F.expr`, streaming queries and published SQL views.
"""

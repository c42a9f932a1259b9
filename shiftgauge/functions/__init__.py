"""Row-level expressions.

Each function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``expr``.
Feed and scoring rules expand to hundreds of operators, and a SQL string reaches the JVM in one
call instead of several calls per operator. Strings from data or user input are never interpolated
into an expression; they are passed with ``lit``.
"""

"""Reusable Spark SQL expression builders. All expressions are evaluated in the JVM.

Builders take and return SQL strings, which reach the JVM in one Py4J call; a `Column` costs several calls per
operator, which adds up to seconds for a parser or an indicator table. Arguments must be atomic expressions: a column
name, a function call, or a parenthesized expression. Results are always atomic, so builders can be nested.
"""

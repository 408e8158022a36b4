"""Business rules as column expressions. Each function takes column names and returns a Column.

Longer formulas are written as one SQL expression, because building each from Column operators would cost hundreds of
Py4J calls before the query even starts. Functions whose names end in ``_sql`` return SQL strings.
"""

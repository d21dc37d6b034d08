"""Spark SQL expression builders. Nothing in this package operates on a DataFrame.

Formulas are SQL strings rather than ``Column`` objects, so they can be declared before a
session exists and a large formula reaches the JVM in one call instead of hundreds.
"""

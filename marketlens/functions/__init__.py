"""Column expressions: parsing, labels, calendar parts, money and formatting.

Every function returns a native Spark ``Column`` (no Python UDFs), so the
expressions stay inside whole-stage code generation.
"""

"""Relational operators: DataFrame -> DataFrame building blocks."""

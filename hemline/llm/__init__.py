"""Operators that turn a text corpus into training data. Nothing else in Hemline imports them."""

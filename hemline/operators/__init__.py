"""Generic DataFrame operators that are independent of the listing schema and tolerate key skew."""

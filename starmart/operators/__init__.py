"""Generic DataFrame operators that take column names and have no electricity domain logic."""

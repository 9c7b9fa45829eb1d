"""Column expressions shared by the operators: parsing, rounding, calendar and the queue formula."""

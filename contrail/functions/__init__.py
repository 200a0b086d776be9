"""Column expressions shared by operators: calendar, clock, labels, draws."""

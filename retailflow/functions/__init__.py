"""Column expressions shared by the operators: order time, money, JSON."""

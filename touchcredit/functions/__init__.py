"""Column expressions shared by all operators: strict time parsing, ratios and labels."""

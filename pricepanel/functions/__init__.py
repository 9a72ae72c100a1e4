"""Column expressions shared by the models: names, keys, numbers and dates."""

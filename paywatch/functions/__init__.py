"""Column expressions shared by the operators: money, risk bands, hashing."""

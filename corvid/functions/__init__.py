"""Column expressions shared by the operators (tokenizers, math, array helpers)."""

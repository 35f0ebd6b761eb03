"""Skew-resistant relational operators that are independent of the shipping domain."""

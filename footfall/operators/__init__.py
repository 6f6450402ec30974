"""Skew-tolerant DataFrame operators that stay parallel when one key holds a large share of rows."""

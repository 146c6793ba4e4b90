"""Table storage: the warehouse, partitioning strategies and scratch space."""

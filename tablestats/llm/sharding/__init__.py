"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in a single shard."""

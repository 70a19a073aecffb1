"""Array kernels that run within a task on a bounded batch, shard or tile of data."""

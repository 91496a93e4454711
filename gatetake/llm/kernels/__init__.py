"""NumPy kernels that run on one bounded block of rows within a task. Spark handles partitioning and data movement."""

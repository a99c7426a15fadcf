"""NumPy kernels that run inside Spark tasks, always on a bounded batch or tile."""

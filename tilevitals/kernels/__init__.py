"""Executor-side NumPy kernels for byte and pixel operations that Spark SQL cannot express."""

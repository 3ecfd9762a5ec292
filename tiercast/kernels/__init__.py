"""Numerical kernels for steps that SQL cannot express. They run inside Spark tasks on small batches of series."""

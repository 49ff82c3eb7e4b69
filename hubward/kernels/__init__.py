"""NumPy kernels that run inside Spark tasks, on groups whose size is already bounded.

A set of ``n`` points is an array of shape ``(dim, n)``. Ties are broken by lowest index.
"""

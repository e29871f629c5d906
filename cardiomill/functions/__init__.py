"""SQL expression builders and the small NumPy kernels that tasks apply to one signal or one image."""

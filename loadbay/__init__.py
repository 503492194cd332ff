"""Load landed files into warehouse tables and replicate them to serving stores using Spark."""

__version__ = "0.1.0"

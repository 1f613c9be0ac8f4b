"""PySpark jobs that load operational data into layered tables and reporting marts."""

__version__ = "0.1.0"

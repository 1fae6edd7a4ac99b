"""Species checklists and conservation-status tables, built with Spark."""

__version__ = "0.1.0"

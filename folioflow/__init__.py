"""Spark jobs for shop event analytics and for curating and searching an exam-question archive."""

__version__ = "0.1.0"

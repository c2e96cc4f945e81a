"""School-system analytics on Spark: directory, enrolment, assessments, visitors' stories and maps."""

__version__ = "0.1.0"

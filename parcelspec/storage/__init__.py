"""File access and intermediate tables on any file system supported by Spark."""

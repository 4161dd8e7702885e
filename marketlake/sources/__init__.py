"""File readers and writers. Paths are passed as arguments and may use any Hadoop file system."""

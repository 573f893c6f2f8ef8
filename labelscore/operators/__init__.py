"""DataFrame -> DataFrame building blocks of the evaluation jobs."""

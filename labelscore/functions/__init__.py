"""Column expressions: label cleaning, report text splitting, reply parsing
and confusion-matrix metrics.  All are built-in Spark SQL expressions, so
they run inside whole-stage code generation without Python workers."""

"""DataFrame -> DataFrame transforms built from built-in Spark SQL expressions."""

"""Column-level building blocks: Spark SQL expressions, and Arrow UDFs for FFT and filtering."""

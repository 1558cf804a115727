"""Model fitting. Every pass over the data is a Spark job; the driver holds only the parameters."""

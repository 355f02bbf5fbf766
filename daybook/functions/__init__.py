"""Column expressions that run entirely in the JVM, with no Python UDFs."""

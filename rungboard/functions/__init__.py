"""Column expressions that run entirely in the JVM. The library uses no Python UDFs."""

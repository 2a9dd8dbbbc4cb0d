"""Column expressions. All of them run in the JVM and also support streaming DataFrames."""

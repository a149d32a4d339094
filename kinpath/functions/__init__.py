"""Column expressions for ids, lineages and timestamps. All of them run in the JVM."""

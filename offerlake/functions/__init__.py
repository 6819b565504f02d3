"""Column expressions. All use only built-in Spark functions and return null instead of raising."""

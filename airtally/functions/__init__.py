"""Column expressions. All use Spark built-ins, so they benefit from code generation."""

"""Column-level helpers: every function takes and returns Spark ``Column``s
built from built-in expressions, so they run inside whole-stage codegen."""

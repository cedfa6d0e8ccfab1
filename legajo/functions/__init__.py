"""Column -> Column helpers; every one compiles to native Spark expressions."""

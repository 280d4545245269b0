"""Table operators: plain ``DataFrame -> DataFrame`` functions over bars and landing tables."""

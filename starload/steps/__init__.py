"""Individual load steps, for tracing an unexpected value to the transformation that produced it."""

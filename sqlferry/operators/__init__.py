"""DataFrame transformations that are independent of sources and sinks."""

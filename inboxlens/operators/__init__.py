"""DataFrame -> DataFrame table operators."""

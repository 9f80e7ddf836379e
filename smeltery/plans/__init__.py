"""The warehouse model: transformations that derive each layer's tables from the previous layer."""

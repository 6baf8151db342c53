"""DataFrame transformations. They write only to the shared working directory."""

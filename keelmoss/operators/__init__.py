"""DataFrame transforms for the five pipeline stages, and the scalable primitives they are built on."""

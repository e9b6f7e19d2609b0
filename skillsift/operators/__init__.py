"""DataFrame transformations shared by the jobs, analyses and streams."""

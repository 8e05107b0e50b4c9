"""DataFrame-to-DataFrame transformations that the jobs are composed of."""

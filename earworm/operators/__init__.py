"""DataFrame transformations used to build the models and jobs."""

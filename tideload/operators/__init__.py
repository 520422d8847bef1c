"""DataFrame transformations that can be used standalone or within a job."""

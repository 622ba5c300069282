"""What every job needs of the cluster: a session, paths, scratch space and checks of size."""

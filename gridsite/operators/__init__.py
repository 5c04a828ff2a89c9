"""DataFrame -> DataFrame operators of the siting job."""

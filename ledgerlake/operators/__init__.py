"""DataFrame -> DataFrame transformations of the transfer feed."""

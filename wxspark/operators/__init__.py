"""Table operations over observations, documents, locations, the manifest and users."""

"""End-to-end jobs composed from operators: request planning, landing and the update job."""

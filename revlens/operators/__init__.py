"""DataFrame -> DataFrame operators over reviews, deliveries and model calls."""

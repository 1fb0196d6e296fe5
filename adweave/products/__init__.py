"""Product analytics: entity resolution, lifecycle and return on ad spend."""

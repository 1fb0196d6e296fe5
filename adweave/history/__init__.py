"""Track metric and name changes across loads using superseded fetches."""
